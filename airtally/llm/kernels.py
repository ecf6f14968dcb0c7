"""Run Python functions over text columns in Arrow batches of bounded size."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Words and tokens use about 30x the memory of the raw text, so Spark's default batch size is too large.
BATCH_BYTES = 2 * 1024 * 1024

Kernel = Callable[[list[bytes]], Sequence[tuple] | pa.StructArray]


def to_utf8_bytes(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size unless it is already configured, and return ``df`` unchanged."""
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    return df


def with_kernel_columns(
    df: DataFrame, kernel: Kernel, schema: str, column: str = "text"
) -> DataFrame:
    """Apply ``kernel`` as an Arrow UDF, adding or replacing the columns in ``schema``.

    ``kernel`` receives a batch of UTF-8 texts and returns one record per text. No other column leaves
    the JVM, and nothing is shuffled.
    """
    return_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(return_type)

    @F.arrow_udf(return_type)
    def compute(texts: pa.Array) -> pa.Array:
        records = kernel(texts.to_pylist())
        if isinstance(records, pa.Array):
            return records.cast(arrow_type)
        return pa.array(records, arrow_type)

    # Wrap the UDF in a single-row generator so that filters on its output do not re-evaluate it.
    output_columns = F.inline(F.array(compute(to_utf8_bytes(column))))
    return (
        limit_arrow_batch_size(df).drop(*return_type.names).select("*", output_columns)
    )
