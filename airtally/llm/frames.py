"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HASH_RANGE = 2**53


def hash_fraction(*columns: str) -> str:
    """Build a hash expression that is uniform in [0, 1) and deterministic across task retries."""
    return f"pmod(xxhash64({', '.join(columns)}), {_HASH_RANGE}) / {_HASH_RANGE}"


def sample_distinct_keys(df: DataFrame, key_column: str, limit: int) -> DataFrame:
    """Sample up to ``limit`` distinct non-null values of ``key_column`` by hash."""
    keys_df = df.select(key_column).dropna()
    n_keys = keys_df.agg(F.approx_count_distinct(key_column)).first()[0]
    sampled_df = keys_df.filter(
        F.expr(hash_fraction(key_column)) * n_keys <= 2 * limit + 100
    )
    return (
        sampled_df.distinct()
        .orderBy(F.expr(hash_fraction(key_column)), key_column)
        .limit(limit)
    )


def apply_preserving_columns(
    documents_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform that reads ``doc_id`` and ``text``, and return only the input columns.

    Other columns are temporarily renamed so they cannot collide with columns the transform adds.
    """
    temp_names = [
        name if name.lower() in ("doc_id", "text") else f"_carried_{position}"
        for position, name in enumerate(documents_df.columns)
    ]
    return (
        transform(documents_df.toDF(*temp_names))
        .select(*temp_names)
        .toDF(*documents_df.columns)
    )
