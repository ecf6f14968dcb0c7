"""Per-city exposure metrics for heat, air pollution and the two combined."""

from pyspark.sql import DataFrame

from airtally.functions.clock import hour_start
from airtally.functions.heat import (
    DANGEROUS_HEAT,
    HEAT_TIERS,
    heat_index,
    tier_name,
    tier_order,
)
from airtally.functions.numeric import is_below_rounded
from airtally.functions.sql import aggregate, derive, literal, explode_records, project
from airtally.operators.periods import (
    HourWindow,
    daily_means,
    hourly_means,
    add_hourly_windows,
)
from airtally.operators.spans import merge_spans
from airtally.schema import DAILY_LIMITS, PM25_LIMIT, POLLUTANTS

BASELINE_HOURS = 24
MIN_BASELINE_HOURS = 12
SPIKE_STDDEV_THRESHOLD = 3
SPIKE_MARGIN = 1e-6


def is_smog(mean_pm25: str) -> str:
    """Return a SQL predicate for mean PM2.5 exceeding the limit, ignoring floating-point error."""
    return is_below_rounded(str(PM25_LIMIT), mean_pm25)


def with_heat_index(readings: DataFrame) -> DataFrame:
    """Add the apparent temperature as ``heat_index_c``."""
    return derive(readings, heat_index_c=heat_index())


def with_heat_stress(readings: DataFrame) -> DataFrame:
    """Add the heat index, its ``heat_stress`` tier and the tier's sort order for charts."""
    tier_order_df = derive(
        with_heat_index(readings), heat_stress_order=tier_order("heat_index_c")
    )
    return derive(tier_order_df, heat_stress=tier_name("heat_stress_order"))


def compute_heat_stress_exposure(readings: DataFrame) -> DataFrame:
    """Return the count and share of readings per city and tier, and the number of days peaking in it."""
    tier_orders = range(1, len(HEAT_TIERS) + 1)
    daily_df = daily_means(
        with_heat_stress(readings),
        highest="max(heat_stress_order)",
        n="count(*)",
        **{
            f"n_{order}": f"count_if(heat_stress_order = {order})"
            for order in tier_orders
        },
    )
    city_stats_df = aggregate(
        daily_df,
        "city",
        n="sum(n)",
        **{f"n_{order}": f"sum(n_{order})" for order in tier_orders},
        **{f"days_{order}": f"count_if(highest = {order})" for order in tier_orders},
    )
    unpivot_expr = explode_records(
        {
            "heat_stress_order": str(order),
            "heat_stress": tier_name(str(order)),
            "n_readings": f"n_{order}",
            "share": f"n_{order} / n",
            "n_days": f"days_{order}",
        }
        for order in tier_orders
    )
    return project(city_stats_df, "city", unpivot_expr)


def find_heat_and_smog_days(readings: DataFrame) -> DataFrame:
    """Find days with both dangerous heat and smog, and count the readings where they coincide."""
    daily_df = daily_means(
        with_heat_index(readings),
        max_heat_index_c="max(heat_index_c)",
        daily_pm25="avg(pm2_5)",
        n_joint=f"count_if(heat_index_c >= {DANGEROUS_HEAT} AND pm2_5 > {PM25_LIMIT})",
    )
    return daily_df.filter(
        f"max_heat_index_c >= {DANGEROUS_HEAT} AND {is_smog('daily_pm25')}"
    )


def compute_rolling_pollutant_means(readings: DataFrame) -> DataFrame:
    """Compute trailing averages of the hourly means: 24 hours for particulates and 8 for ozone."""
    windows = {
        "pm25_24h": HourWindow("avg(pm2_5)", -23, 0),
        "pm10_24h": HourWindow("avg(pm10)", -23, 0),
        "ozone_8h": HourWindow("avg(ozone)", -7, 0),
        "hours_24h": HourWindow("count(*)", -23, 0),
        "hours_8h": HourWindow("count(*)", -7, 0),
    }
    rolling_df = add_hourly_windows(
        hourly_means(readings, "pm2_5", "pm10", "ozone"), **windows
    )
    result_df = rolling_df.selectExpr(
        "city", f"{hour_start('hour')} AS hour_start", *windows
    )
    return derive(result_df, hours_24h="int(hours_24h)", hours_8h="int(hours_8h)")


def detect_pollution_spikes(readings: DataFrame) -> DataFrame:
    """Find hours where a pollutant is over three standard deviations above the city's prior 24-hour mean."""
    agg_exprs = {"n_hours": "count(*)"}
    for name in POLLUTANTS:
        agg_exprs |= {
            f"sum_{name}": f"sum({name})",
            f"std_{name}": f"stddev_pop({name})",
        }
    baselines_df = add_hourly_windows(
        hourly_means(readings, *POLLUTANTS),
        **{
            name: HourWindow(expr, -BASELINE_HOURS, -1)
            for name, expr in agg_exprs.items()
        },
    )
    unpivot_expr = explode_records(
        {
            "pollutant": literal(name),
            "hourly_value": name,
            "baseline_mean": f"sum_{name} / n_hours",
            "baseline_std": f"std_{name}",
        }
        for name in POLLUTANTS
    )
    hourly_df = project(
        baselines_df.filter(f"n_hours >= {MIN_BASELINE_HOURS}"),
        "city",
        "hour",
        unpivot_expr,
    )
    threshold = f"(baseline_mean + {SPIKE_STDDEV_THRESHOLD} * baseline_std)"
    return hourly_df.filter(f"hourly_value - {threshold} > {SPIKE_MARGIN}").selectExpr(
        "city",
        "pollutant",
        f"{hour_start('hour')} AS hour_start",
        "hourly_value",
        "baseline_mean",
        "baseline_std",
    )


def find_pollution_episodes(readings: DataFrame, min_hours: int = 6) -> DataFrame:
    """Find runs of at least ``min_hours`` consecutive hours with PM2.5 above the limit."""
    polluted_df = project(
        hourly_means(readings, "pm2_5").filter(is_smog("pm2_5")),
        "city",
        start_time=hour_start("hour"),
        end_time=hour_start("hour"),
        n_hours="1L",
        total="pm2_5",
        peak="pm2_5",
    )
    episodes_df = merge_spans(polluted_df, 1, n_hours="sum", total="sum", peak="max")
    return project(
        episodes_df.filter(f"n_hours >= {min_hours}"),
        "city",
        start_hour="start_time",
        end_hour="end_time",
        n_hours="n_hours",
        avg_pm25="total / n_hours",
        peak_pm25="peak",
    )


def count_exceedance_days(readings: DataFrame) -> DataFrame:
    """Count days above the daily limit and the longest streak of them per city and pollutant.

    The window runs over daily aggregates, so each partition has one row per date regardless of
    how many readings the city has.
    """
    date_window = "OVER (PARTITION BY city ORDER BY day)"
    daily_df = derive(daily_means(readings, *POLLUTANTS), day="unix_date(reading_date)")
    daily_df = derive(
        daily_df, absent_day=f"IF(lag(day) {date_window} = day - 1, NULL, day - 1)"
    )
    streak_exprs = {
        name: f"day - max(IF({is_below_rounded(str(limit), name)}, absent_day, day)) {date_window}"
        for name, limit in DAILY_LIMITS.items()
    }
    unpivot_expr = explode_records(
        {"pollutant": literal(name), "streak": name} for name in DAILY_LIMITS
    )
    return aggregate(
        project(project(daily_df, "city", **streak_exprs), "city", unpivot_expr),
        "city",
        "pollutant",
        n_days="count(*)",
        days_over="count_if(streak > 0)",
        longest_streak="bigint(max(streak))",
    )
