"""Per-city ridge regression of PM2.5 on weather measures.

Covariances are computed as ordinary aggregates, and each city's small linear system is solved within
a single row, so memory use does not grow with the number of readings per city.
"""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame

from airtally.functions.sql import aggregate, derive, project

SLOPES = {
    "b_temperature": "temperature_2m",
    "b_humidity": "relative_humidity_2m",
    "b_precipitation": "precipitation",
    "b_wind": "wind_speed_10m",
}
RIDGE_PENALTY = 1


def fit_pm25_weather_regression(readings: DataFrame, min_rows: int = 48) -> DataFrame:
    """Return each city's intercept, slopes and ``rmse``. The ridge penalty gives constant predictors slope 0."""
    variables = [*SLOPES.values(), "pm2_5"]
    target_idx = len(SLOPES)
    scatter_exprs = {
        _matrix_column_name(
            i, j
        ): f"covar_pop({variables[i]}, {variables[j]}) * count(*)"
        + (f" + {RIDGE_PENALTY}" if i == j < target_idx else "")
        for i, j in combinations_with_replacement(range(target_idx + 1), 2)
    }
    mean_exprs = {name: f"avg({name})" for name in variables}
    stats_df = aggregate(
        readings, "city", n="count(*)", **mean_exprs, **scatter_exprs
    ).filter(f"n >= {min_rows}")
    for pivot in range(target_idx):
        stats_df = derive(stats_df, **_sweep(pivot, target_idx + 1))

    slopes = {name: _matrix_column_name(i, target_idx) for i, name in enumerate(SLOPES)}
    weighted_sum_expr = " + ".join(
        f"{slopes[name]} * {measure}" for name, measure in SLOPES.items()
    )
    penalty_expr = " + ".join(
        f"{RIDGE_PENALTY} * pow({slope}, 2)" for slope in slopes.values()
    )
    return project(
        stats_df,
        "city",
        "n",
        intercept=f"pm2_5 - ({weighted_sum_expr})",
        **slopes,
        rmse=f"sqrt(greatest({_matrix_column_name(target_idx, target_idx)} - ({penalty_expr}), 0) / n)",
    )


def _sweep(pivot: int, size: int) -> dict[str, str]:
    """Build expressions for the sweep operator (Goodnight, 1979) on a symmetric matrix stored in columns.

    Once all predictors are swept, the last matrix column holds the slopes and the minimised loss.
    """
    pivot_col = _matrix_column_name(pivot, pivot)
    exprs = {}
    for i, j in combinations_with_replacement(range(size), 2):
        if i == j == pivot:
            exprs[pivot_col] = f"-1 / {pivot_col}"
        elif pivot in (i, j):
            exprs[_matrix_column_name(i, j)] = (
                f"{_matrix_column_name(i, j)} / {pivot_col}"
            )
        else:
            exprs[_matrix_column_name(i, j)] = (
                f"{_matrix_column_name(i, j)} - {_matrix_column_name(i, pivot)} * {_matrix_column_name(j, pivot)} / {pivot_col}"
            )
    return exprs


def _matrix_column_name(i: int, j: int) -> str:
    return f"s_{min(i, j)}_{max(i, j)}"
