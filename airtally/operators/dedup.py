"""Deduplication of repeated and revised readings to one row per city and timestamp.

Both passes are aggregations, so duplicates are combined map-side before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from airtally.functions.sql import aggregate
from airtally.schema import KEY, READING_COLUMNS


def dedup_exact(
    readings: DataFrame,
    order: str = "ingest_seq",
    within: Sequence[str] = (),
    **figures: str,
) -> DataFrame:
    """Deduplicate on city, timestamp and all measures, keeping the earliest row. Nulls compare equal.

    ``within`` lists additional grouping columns, such as the partitioning columns.
    """
    return aggregate(
        readings, *READING_COLUMNS, *within, **{order: f"min({order})"}, **figures
    )


def dedup_keep_last(
    frame: DataFrame,
    keys: Sequence[str] = KEY,
    order: str = "ingest_seq",
    **figures: str,
) -> DataFrame:
    """Return the latest row for each key, preserving its null values.

    Rows with the same key and ``order`` value must be identical. ``figures`` are additional
    aggregate expressions, evaluated over all rows of each key.
    """
    value_cols = [name for name in frame.columns if name != order and name not in keys]
    latest_exprs = {name: f"max_by({name}, {order})" for name in value_cols}
    return aggregate(
        frame, *keys, **{order: f"max({order})"}, **latest_exprs, **figures
    )


def dedup_readings(readings: DataFrame, order: str = "ingest_seq") -> DataFrame:
    """Drop exact duplicates, then keep the latest version of each reading.

    Step order matters: given versions A, B, A, the second A is a stale resend, so B is kept.
    """
    return dedup_keep_last(dedup_exact(readings, order), KEY, order)
