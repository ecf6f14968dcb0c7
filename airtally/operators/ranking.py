"""Exact quantiles and ranks, computed without moving a whole column into one task.

Spark's ``percentile`` and ``rank`` process each group in a single task. This module aggregates to
value counts first, then derives each value's sorted position from a range-partitioned running total.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from airtally.functions.sql import aggregate, derive, literal, project
from airtally.operators.series import Series, total_before, total_overall


def count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the occurrences (``n``) of each non-null ``value`` per ``column_name``."""
    unpivoted = df.unpivot([], list(columns), "column_name", "value").filter(
        "value IS NOT NULL"
    )
    return aggregate(unpivoted, "column_name", "value", n="count(*)")


def add_tallies(tallies: DataFrame) -> DataFrame:
    """Sum unioned value counts and drop zero totals. A negative ``n`` retracts occurrences."""
    return aggregate(tallies, "column_name", "value", n="sum(n)").filter("n <> 0")


def summarize_value_counts(
    tallies: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute each column's count, mean, sample stddev, min, max and exact quantiles from value counts.

    Quantile q is linearly interpolated at position q(n - 1) of the sorted values.
    """
    cumulative = Series.of(tallies, "column_name", "value").scan(
        n_lower=total_before("n"),
        total=total_overall("n"),
        value_sum=total_overall("value * n"),
    )
    return aggregate(
        derive(cumulative.rows, mean="value_sum / total"),
        "column_name",
        n_numbers="sum(n)",
        mean_value="max(mean)",
        std_value="sqrt(try_divide(sum(n * pow(value - mean, 2)), sum(n) - 1))",
        min_value="min(value)",
        **{name: _quantile(probability) for name, probability in quantiles.items()},
        max_value="max(value)",
    )


def compute_medians(tallies: DataFrame) -> dict[str, float]:
    """Compute the exact median of each column from its value counts."""
    summary = summarize_value_counts(tallies, {"median": 0.5})
    return dict(summary.selectExpr("column_name", "median").collect())


def rank_descending(
    df: DataFrame, key: str, value_column: str, rank_column: str
) -> DataFrame:
    """Rank rows by descending value within each key. Ties share a rank and leave gaps, as in ``rank``."""
    value_counts = aggregate(df, key, f"-{value_column} AS _negated", _n="count(*)")
    cumulative = (
        Series.of(value_counts, key, "_negated").scan(_n_higher=total_before("_n")).rows
    )
    ranks = project(cumulative, key, "_negated", **{rank_column: "_n_higher + 1"})
    return (
        derive(df, _negated=f"-{value_column}")
        .join(ranks, [key, "_negated"])
        .drop("_negated")
    )


def _quantile(probability: float) -> str:
    position = f"{literal(probability)} * (total - 1)"
    lower = f"max(IF(n_lower <= floor({position}), value, NULL))"
    upper = f"max(IF(n_lower <= ceil({position}), value, NULL))"
    return f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"
