"""Approximate quantiles and distinct counts from mergeable sketches, for when exact ones are too costly."""

from pyspark.sql import DataFrame

from airtally.functions.clock import date_of
from airtally.functions.sql import aggregate, literal, explode_records, project
from airtally.schema import MEASURES, POLLUTANTS

# The relative rank error of a quantile is at most 1 / accuracy.
PROFILE_ACCURACY = 4000
CITY_ACCURACY = 1000

# 2 ** 14 HyperLogLog registers give distinct counts a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def approx_profile(numeric_df: DataFrame) -> DataFrame:
    """Return the exact count, approximate quartiles and approximate distinct count of each measure."""
    agg_exprs = {}
    for name in MEASURES:
        hash_expr = f"IF({name} IS NULL, NULL, xxhash64({name}))"
        agg_exprs[f"n_{name}"] = f"count({name})"
        agg_exprs[f"q_{name}"] = (
            f"percentile_approx({name}, array(0.25, 0.5, 0.75), {PROFILE_ACCURACY})"
        )
        agg_exprs[f"d_{name}"] = f"hll_sketch_estimate({_hll_sketch_expr(hash_expr)})"
    unpivot_expr = explode_records(
        {
            "measure_name": literal(name),
            "n_numbers": f"n_{name}",
            "p25": f"q_{name}[0]",
            "p50": f"q_{name}[1]",
            "p75": f"q_{name}[2]",
            "n_distinct": f"d_{name}",
        }
        for name in MEASURES
    )
    return project(aggregate(numeric_df, **agg_exprs), unpivot_expr)


def approx_medians(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Return the approximate median of each column, or None for a column with no values."""
    estimates = (
        df.approxQuantile(columns, [0.5], 1 / PROFILE_ACCURACY) if columns else []
    )
    return {
        name: next(iter(quantiles), None)
        for name, quantiles in zip(columns, estimates, strict=True)
    }


def approx_pollutant_percentiles(readings: DataFrame) -> DataFrame:
    """Estimate the p50, p95 and p98 per city and pollutant, both monthly and over all time."""
    periods_expr = f"explode(array(trunc({date_of('timestamp')}, 'month'), NULL))"
    percentiles_df = aggregate(
        project(readings, "city", *POLLUTANTS, month=periods_expr),
        "city",
        "month",
        n="count(*)",
        **{
            p: f"percentile_approx({p}, array(0.5, 0.95, 0.98), {CITY_ACCURACY})"
            for p in POLLUTANTS
        },
    )
    unpivot_expr = explode_records(
        {"pollutant": literal(name), "levels": name} for name in POLLUTANTS
    )
    return project(
        project(percentiles_df, "city", "month", "n", unpivot_expr),
        "city",
        "pollutant",
        period="coalesce(substring_index(string(month), '-', 2), 'all')",
        n="n",
        p50="levels[0]",
        p95="levels[1]",
        p98="levels[2]",
    )


def approx_reporting_coverage(valid_df: DataFrame) -> DataFrame:
    """Count rows and estimate distinct cities and city-hours per day and month.

    Monthly city counts are computed by merging the daily sketches.
    """
    daily_df = aggregate(
        valid_df,
        f"{date_of('timestamp')} AS day",
        n="count(*)",
        cities=_hll_sketch_expr("xxhash64(city)"),
        city_hours=f"hll_sketch_estimate({_hll_sketch_expr('xxhash64(city, hour(timestamp))')})",
    )
    grains_expr = explode_records(
        [
            {"grain": "'day'", "period_start": "day"},
            {"grain": "'month'", "period_start": "trunc(day, 'month')"},
        ]
    )
    return aggregate(
        project(daily_df, "*", grains_expr),
        "grain",
        "period_start",
        n_rows="sum(n)",
        n_cities="hll_sketch_estimate(hll_union_agg(cities))",
        n_city_hours="sum(city_hours)",
    )


def _hll_sketch_expr(hash_expr: str) -> str:
    return f"hll_sketch_agg({hash_expr}, {HLL_LG_CONFIG_K})"
