"""Pollution drivers by city: weather, rainfall, day of week and local time of day."""

from pyspark.sql import DataFrame

from airtally.functions.clock import day_type, hour_start, is_weekend
from airtally.functions.sql import aggregate, derive, project
from airtally.functions.statistics import correlation, student_t_upper_tail
from airtally.operators.lookup import join_lookup
from airtally.operators.periods import (
    HourWindow,
    daily_means,
    hourly_means,
    add_hourly_windows,
)
from airtally.operators.spans import merge_spans
from airtally.schema import POLLUTANTS, WEATHER_MEASURES

MIN_STANDARD_ERROR = 1e-4


def compute_weather_pollution_correlation(readings: DataFrame) -> DataFrame:
    """Correlate every weather measure with every pollutant per city, in a single pass."""
    levels_df = readings.unpivot(
        ["city", *WEATHER_MEASURES], list(POLLUTANTS), "pollutant", "level"
    )
    corr_exprs = {name: correlation(name, "level") for name in WEATHER_MEASURES}
    correlations_df = aggregate(
        levels_df, "city", "pollutant", n="count(*)", **corr_exprs
    ).unpivot(
        ["city", "pollutant", "n"], list(corr_exprs), "weather_measure", "correlation"
    )
    return correlations_df.selectExpr(
        "city", "weather_measure", "pollutant", "n", "correlation"
    )


def compute_rain_washout(readings: DataFrame) -> DataFrame:
    """Return each rain event with the PM2.5 in the hours immediately before and after it."""
    hourly_df = add_hourly_windows(
        hourly_means(readings, "precipitation", "pm2_5"),
        earlier=HourWindow("max(pm2_5)", -1, -1),
        later=HourWindow("max(pm2_5)", 1, 1),
    )
    rain_hours_df = project(
        hourly_df.filter("precipitation > 0"),
        "city",
        start_time=hour_start("hour"),
        end_time=hour_start("hour"),
        n_hours="1L",
        total_mm="precipitation",
        opening="struct(hour, earlier)",
        closing="struct(hour, later)",
    )
    return project(
        merge_spans(
            rain_hours_df,
            1,
            n_hours="sum",
            total_mm="sum",
            opening="min",
            closing="max",
        ),
        "city",
        "start_time AS start_hour",
        "n_hours",
        "total_mm",
        pm25_before="opening.earlier",
        pm25_after="closing.later",
        pm25_ratio="try_divide(closing.later, opening.earlier)",
    )


def run_weekday_effect_test(readings: DataFrame) -> DataFrame:
    """Run a one-sided Welch's t-test per city of whether daily PM2.5 is higher on weekdays."""
    weekend_expr = f"IF({is_weekend('reading_date')}, pm2_5, NULL)"
    weekday_expr = f"IF({is_weekend('reading_date')}, NULL, pm2_5)"
    stats_df = aggregate(
        daily_means(readings, "pm2_5"),
        "city",
        n_weekdays=f"count({weekday_expr})",
        n_weekend_days=f"count({weekend_expr})",
        weekday_pm25=f"avg({weekday_expr})",
        weekend_pm25=f"avg({weekend_expr})",
        weekday_noise=f"var_samp({weekday_expr}) / count({weekday_expr})",
        weekend_noise=f"var_samp({weekend_expr}) / count({weekend_expr})",
    )
    std_error = "sqrt(weekday_noise + weekend_noise)"
    t_values_df = derive(
        stats_df,
        t_value=f"IF({std_error} >= {MIN_STANDARD_ERROR}, (weekday_pm25 - weekend_pm25) / {std_error}, NULL)",
        freedom="""try_divide(
            pow(weekday_noise + weekend_noise, 2),
            try_divide(pow(weekday_noise, 2), n_weekdays - 1)
                + try_divide(pow(weekend_noise, 2), n_weekend_days - 1))""",
    )
    p_values_df = derive(
        t_values_df, p_value=student_t_upper_tail("t_value", "freedom")
    )
    return p_values_df.drop("weekday_noise", "weekend_noise", "freedom")


def compute_local_hour_profile(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Average PM2.5 and NO2 by city, day type and local hour.

    Cities without a UTC offset fall back to the stored timestamp.
    """
    offsets_df = locations.selectExpr("city", "utc_offset_minutes")
    local_time_df = derive(
        join_lookup(readings, offsets_df, "city", spread_by="timestamp"),
        local_time="timestamp + coalesce(utc_offset_minutes, 0) * INTERVAL '1' MINUTE",
    )
    return aggregate(
        local_time_df,
        "city",
        f"{day_type('local_time')} AS day_type",
        "hour(local_time) AS local_hour",
        "utc_offset_minutes IS NOT NULL AS offset_known",
        n="count(*)",
        avg_pm25="avg(pm2_5)",
        avg_no2="avg(nitrogen_dioxide)",
    )
