"""Skew-tolerant joins to lookup tables with one row per join key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.sql import derive
from airtally.operators.lineage import Measured, checkpoint
from airtally.session import broadcast_limit

NUM_SALT_BUCKETS = 32


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a file-based table uses only the file listing."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def join_lookup(
    df: DataFrame,
    lookup: DataFrame | Measured,
    on: str,
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per value of the join key ``on``.

    The lookup is broadcast if it fits within ``spark.sql.autoBroadcastJoinThreshold``. Otherwise the
    join is salted with ``spread_by``, expressions that vary within a key. This distributes hot keys
    across tasks even in streaming queries, where AQE skew handling is disabled.
    """
    is_measured = isinstance(lookup, Measured)
    lookup, n_bytes = (
        (lookup.rows, lookup.n_bytes)
        if is_measured
        else (lookup, estimate_size_bytes(lookup))
    )
    if n_bytes <= broadcast_limit(lookup.sparkSession):
        return df.join(F.broadcast(lookup), on, how)
    return salted_join(df, lookup, [on], spread_by, how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Salt ``df`` by hashing ``spread_by`` and join it to ``lookup_df``, replicated once per salt bucket."""
    salted_df = derive(
        df, _salt=f"int(pmod(xxhash64({spread_by}), {NUM_SALT_BUCKETS}))"
    )
    replicated_df = derive(
        lookup_df, _salt=f"explode(sequence(0, {NUM_SALT_BUCKETS - 1}))"
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def join_summary(df: DataFrame, summary_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Join ``df`` to an aggregate that is grouped by the join keys.

    AQE splits skewed partitions only if both sides come directly from a shuffle. The final
    aggregation would run between its shuffle and the join, so the summary is checkpointed first.
    """
    return df.join(checkpoint(summary_df), list(on))
