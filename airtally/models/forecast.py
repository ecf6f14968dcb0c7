"""Day-ahead PM2.5 forecasts: hourly levels and the probability of exceeding the daily limit.

Both models predict the day-over-day change on a log scale, where fluctuations are symmetric and the
mean is close to the median, which minimises absolute error. They capture mean reversion to the city's
baseline and the weekend effect. Each model is pooled across all cities.
"""

import math

from pyspark.sql import DataFrame

from airtally.analytics.exposure import is_smog
from airtally.functions.clock import date_of, hour_start, is_weekend
from airtally.functions.sql import aggregate, derive, literal, project
from airtally.models.linear import LinearModel, fit_linear
from airtally.operators.lineage import Measured, checkpoint_with_metrics
from airtally.operators.lookup import join_lookup
from airtally.operators.periods import daily_means, hourly_means
from airtally.schema import PM25_LIMIT

TEST_DAYS = 7
BASELINE_DAYS = 28
EVENING_START_HOUR = 20
MIN_LOG_ERROR = 0.05

HOURLY_FEATURES = ("above_usual", "weekend_change")
DAILY_FEATURES = (*HOURLY_FEATURES, "evening_rise")


def build_hourly_features(readings: DataFrame) -> DataFrame:
    """Build per-city features, as of the end of each hour, for predicting the same hour of the next day."""
    hourly_df = derive(hourly_means(readings, "pm2_5"), day="int(floor(hour / 24))")
    return _with_history_features(hourly_df, "city, pmod(hour, 24)")


def build_daily_features(readings: DataFrame) -> DataFrame:
    """Build per-city features, as of the end of each day, for predicting the next day."""
    evening_mean_expr = (
        f"avg(pm2_5) FILTER (WHERE hour(timestamp) >= {EVENING_START_HOUR})"
    )
    daily_df = derive(
        daily_means(readings, "pm2_5", evening=evening_mean_expr),
        day="unix_date(reading_date)",
        evening_rise=f"{_log1p_expr('coalesce(evening, pm2_5)')} - {_log1p_expr('pm2_5')}",
    )
    return _with_history_features(daily_df, "city")


def fit_change_model(
    features_df: DataFrame, feature_cols: tuple[str, ...]
) -> LinearModel:
    """Fit the day-over-day change in log PM2.5 on all labelled rows."""
    log_change_expr = f"{_log1p_expr('next_pm25')} - {_log1p_expr('pm2_5')}"
    return fit_linear(
        features_df.filter("next_pm25 IS NOT NULL"), feature_cols, log_change_expr
    )


def fit_with_holdout(
    features_df: DataFrame, feature_cols: tuple[str, ...]
) -> tuple[LinearModel, DataFrame]:
    """Fit on labels dated before the last ``TEST_DAYS`` days; return the model and the holdout set."""
    checkpointed_df, metrics = checkpoint_with_metrics(
        features_df, last_day="coalesce(max(day), 0)"
    )
    labelled_df = checkpointed_df.filter("next_pm25 IS NOT NULL")
    is_test = f"day + 1 > {metrics['last_day'] - TEST_DAYS}"
    return fit_change_model(
        labelled_df.filter(f"NOT {is_test}"), feature_cols
    ), labelled_df.filter(is_test)


def forecast_hours(features_df: DataFrame, model: LinearModel) -> DataFrame:
    """Predict PM2.5 24 hours ahead for each row from ``build_hourly_features``."""
    return project(
        features_df,
        "city",
        hour_start=hour_start("hour + 24"),
        actual_pm25="next_pm25",
        baseline_pm25="pm2_5",
        predicted_pm25=f"greatest(expm1({_log1p_expr('pm2_5')} + {model.prediction}), 0)",
    )


def forecast_smog_days(features_df: DataFrame, model: LinearModel) -> DataFrame:
    """Predict the next-day smog probability for each row from ``build_daily_features``.

    Residuals are assumed to follow a logistic distribution, scaled to match the training RMSE.
    """
    margin_expr = (
        f"{_log1p_expr('pm2_5')} + {model.prediction} - {_log1p_expr(str(PM25_LIMIT))}"
    )
    scale = max(model.rmse, MIN_LOG_ERROR) * math.sqrt(3) / math.pi
    return project(
        features_df,
        "city",
        reading_date="date_add(reading_date, 1)",
        exceeded=is_smog("next_pm25"),
        probability=f"1 / (1 + exp(-({margin_expr}) / {literal(scale)}))",
    )


def forecast_next_day(
    readings: DataFrame, hourly_model: LinearModel, daily_model: LinearModel
) -> DataFrame:
    """Forecast PM2.5 levels and smog probability for the day after each city's latest reading.

    Only readings within each city's feature lookback window are aggregated.
    """
    day_expr = f"unix_date({date_of('timestamp')})"
    last_days = Measured.of(
        aggregate(readings, "city", last_day=f"max({day_expr})"),
        "octet_length(city) + 24",
    )
    joined_df = join_lookup(readings, last_days, "city", spread_by="timestamp")
    recent_df = joined_df.filter(f"{day_expr} > last_day - {BASELINE_DAYS}")

    def filter_last_day(features_df: DataFrame) -> DataFrame:
        return join_lookup(features_df, last_days, "city", spread_by="day").filter(
            "day = last_day"
        )

    levels_df = aggregate(
        forecast_hours(filter_last_day(build_hourly_features(recent_df)), hourly_model),
        "city",
        n_hours="count(*)",
        expected_pm25="avg(predicted_pm25)",
        peak_pm25="max(predicted_pm25)",
        peak_hour="min(struct(-predicted_pm25, hour_start)).hour_start",
    )
    smog_df = forecast_smog_days(
        filter_last_day(build_daily_features(recent_df)), daily_model
    )
    return project(
        smog_df, "city", "reading_date", smog_probability="probability"
    ).join(levels_df, "city")


def _with_history_features(df: DataFrame, partition_by: str) -> DataFrame:
    """Add the shared features and the label. Each window partition must have at most one row per ``day``."""
    window_spec = f"PARTITION BY {partition_by} ORDER BY day"
    baseline_expr = f"avg({_log1p_expr('pm2_5')}) OVER ({window_spec} RANGE {BASELINE_DAYS - 1} PRECEDING)"
    is_weekend_today, is_weekend_tomorrow = (
        is_weekend(f"date_from_unix_date(day + {offset})") for offset in (0, 1)
    )
    return derive(
        df,
        above_usual=f"{_log1p_expr('pm2_5')} - {baseline_expr}",
        weekend_change=f"int({is_weekend_tomorrow}) - int({is_weekend_today})",
        next_pm25=f"IF(lead(day) OVER ({window_spec}) = day + 1, lead(pm2_5) OVER ({window_spec}), NULL)",
    )


def _log1p_expr(expr: str) -> str:
    return f"log1p(greatest({expr}, 0))"
