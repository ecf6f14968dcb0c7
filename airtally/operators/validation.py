"""Data quality checks that a readings table must pass before it is published."""

from pyspark.sql import DataFrame

from airtally.functions.sql import (
    aggregate,
    count_true,
    derive,
    literal,
    explode_records,
    project,
)
from airtally.operators.lineage import checkpoint_with_metrics
from airtally.schema import KEY, READING_COLUMNS

CHECKS = ("columns", "no_nulls", "unique_key")


class CheckFailed(Exception):
    """Raised when validation fails. ``failures`` maps each failed check to its violation count."""

    def __init__(self, failures: dict[str, int]):
        super().__init__(failures)
        self.failures = failures

    def __str__(self) -> str:
        return "failed checks: " + ", ".join(
            f"{name} ({n})" for name, n in self.failures.items()
        )


def check_readings(df: DataFrame) -> DataFrame:
    """Return one row per check (column names, nulls, key uniqueness) with its ``violations`` count."""
    checks = explode_records(
        {"check_name": literal(name), "violations": name} for name in CHECKS
    )
    return derive(project(_compute_check_metrics(df), checks), passed="violations = 0")


def require_publishable(df: DataFrame, allow_empty: bool = False) -> int:
    """Validate the table and return its row count, or raise ``CheckFailed`` with the failed checks."""
    metrics = _compute_check_metrics(df).collect()[0].asDict()
    _require_passed(metrics, allow_empty)
    return metrics["n_rows"]


def sort_and_validate(df: DataFrame) -> DataFrame:
    """Sort by key and checkpoint, raising ``CheckFailed`` on the same checks as ``require_publishable``.

    Range partitioning co-locates rows with the same key, so the checks need no additional shuffle.
    """
    if tuple(df.columns) != READING_COLUMNS:
        raise CheckFailed({"columns": 1})
    sorted_df = df.repartitionByRange(*KEY).sortWithinPartitions(*KEY)
    checkpointed_df, metrics = checkpoint_with_metrics(
        derive(
            sorted_df,
            _nth=f"row_number() OVER (PARTITION BY {', '.join(KEY)} ORDER BY NULL)",
        ),
        n_rows="count(*)",
        no_nulls=f"sum({_null_count_expr(df)})",
        unique_key="count_if(_nth > 1)",
    )
    _require_passed(metrics, allow_empty=False)
    return checkpointed_df.drop("_nth")


def _require_passed(metrics: dict[str, int | None], allow_empty: bool) -> None:
    failures = {name: metrics[name] for name in CHECKS if metrics.get(name)}
    if not metrics["n_rows"] and not allow_empty:
        failures["not_empty"] = 1
    if failures:
        raise CheckFailed(failures)


def _compute_check_metrics(df: DataFrame) -> DataFrame:
    """Compute all check metrics in one pass. A missing column fails ``columns``; other checks skip it."""
    keys = [name for name in KEY if name in df.columns]
    counts_by_key = aggregate(
        df, *keys, n="count(*)", n_null=f"sum({_null_count_expr(df)})"
    ).filter("n > 0")
    return aggregate(
        counts_by_key,
        n_rows="coalesce(sum(n), 0)",
        columns="0L" if tuple(df.columns) == READING_COLUMNS else "1L",
        no_nulls="coalesce(sum(n_null), 0)",
        unique_key="coalesce(sum(n - 1), 0)",
    )


def _null_count_expr(df: DataFrame) -> str:
    return count_true(
        [f"{name} IS NULL" for name in READING_COLUMNS if name in df.columns]
        or ["false"]
    )
