"""Test data builders and helpers for the corpus operator tests."""

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def table(spark, rows, schema: str) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def make_documents_df(spark, rows) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` pairs."""
    return table(spark, rows, "doc_id BIGINT, text STRING")


def with_extra_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add the named columns, each set to the string literal ``extra``."""
    return df.withColumns(dict.fromkeys(column_names, F.lit("extra")))


def generate_words(n_words: int, seed: int) -> list[str]:
    """Generate random words with a low probability of duplicates."""
    rng = Random(seed)
    return [
        "".join(rng.choices("ghiklmnoprstu", k=rng.randint(4, 7)))
        for _ in range(n_words)
    ]


def generate_text(n_words: int, seed: int) -> str:
    """Generate a string of ``n_words`` random, space-separated words."""
    return " ".join(generate_words(n_words, seed))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
