"""Two-way fixed effects model that separates each city's PM2.5 level from shared date effects.

The model is ``daily mean = city level + date effect``. Eliminating the levels leaves one equation
per date, solved by conjugate gradients. Only vectors with one entry per observed date are collected to
the driver, and each iteration runs on the distinct sets of covered dates, which most cities share.
"""

import json
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airtally.functions.sql import aggregate, derive, project
from airtally.operators.lineage import checkpoint
from airtally.operators.periods import daily_means

TOLERANCE = 1e-12

# Rounding may stop the solver short of the tolerance, but a residual above this is a failure.
MAX_RESIDUAL = 1e-8
MAX_ITERATIONS_PER_DATE = 2


def compute_coverage_adjusted_pm25(readings: DataFrame) -> DataFrame:
    """Return each city's average daily PM2.5, both unadjusted and adjusted for its date coverage."""
    daily_df = checkpoint(
        derive(daily_means(readings, "pm2_5"), date="unix_date(reading_date)")
    )
    dates = np.sort(daily_df.select("date").distinct().toArrow()["date"].to_numpy())
    date_index_df = readings.sparkSession.createDataFrame(
        pa.table({"date": dates, "day": np.arange(len(dates))})
    )
    cities_df = checkpoint(
        aggregate(
            daily_df.join(date_index_df.hint("broadcast"), "date"),
            "city",
            avg_daily_pm25="avg(pm2_5)",
            days="sort_array(collect_list(struct(int(day) AS day, pm2_5)))",
        )
    )
    coverage_df = checkpoint(
        aggregate(cities_df, "days.day AS covered", n_cities="count(*)")
    )
    city_counts, deviation_sums = _sum_by_day(
        cities_df.selectExpr("avg_daily_pm25", "inline(days)"),
        len(dates),
        "1",
        "pm2_5 - avg_daily_pm25",
    )

    def predict_deviation_sums(date_effects: np.ndarray) -> np.ndarray:
        mean_effects_df = project(
            coverage_df, "*", mean=_mean_over_days_expr("covered", date_effects)
        )
        exploded_df = project(
            mean_effects_df, "n_cities", "mean", day="explode(covered)"
        )
        return (
            city_counts * date_effects
            - _sum_by_day(exploded_df, len(dates), "n_cities * mean")[0]
        )

    date_effects = _solve_conjugate_gradient(
        predict_deviation_sums, deviation_sums, city_counts
    )
    return project(
        cities_df,
        "city",
        "bigint(size(days)) AS n_days",
        "avg_daily_pm25",
        adjusted_pm25=f"avg_daily_pm25 - {_mean_over_days_expr('days.day', date_effects)}",
    )


def _sum_by_day(df: DataFrame, n_days: int, *exprs: str) -> np.ndarray:
    sum_exprs = {f"_{i}": f"double(sum({expr}))" for i, expr in enumerate(exprs)}
    vectors = np.zeros((len(exprs), n_days))
    for day, *totals in aggregate(df, "day", **sum_exprs).collect():
        vectors[:, day] = totals
    return vectors


def _mean_over_days_expr(days_col: str, vector: np.ndarray) -> str:
    vector_expr = f"from_json('{json.dumps(vector.tolist())}', 'ARRAY<DOUBLE>')"
    return f"(aggregate({days_col}, 0D, (total, day) -> total + {vector_expr}[day]) / size({days_col}))"


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) = rhs``, preconditioned by ``weights``; raise ``ArithmeticError`` on non-convergence.

    The system is singular: for each group of cities connected by shared dates, the effects are only
    identified up to a constant. Starting from zero keeps each group's weighted effects summing to zero.
    """
    solution, residual = np.zeros_like(rhs), rhs
    direction = residual / weights
    error = residual @ direction
    scale = max(error, weights.sum())
    for _ in range(MAX_ITERATIONS_PER_DATE * len(rhs)):
        if error <= TOLERANCE**2 * scale:
            break
        product = matvec(direction)
        curvature = direction @ product
        if curvature <= TOLERANCE * (weights @ direction**2):
            break
        solution = solution + error / curvature * direction
        residual = residual - error / curvature * product
        prev_error = error
        error = residual @ (residual / weights)
        direction = residual / weights + error / prev_error * direction
    if not error <= MAX_RESIDUAL**2 * scale:
        raise ArithmeticError(
            f"the date effects did not converge: residual {np.sqrt(error / scale):.1e}"
        )
    return solution
