"""Table profiling: shape, data types, non-null counts, summary statistics and row previews."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from airtally.functions.sql import aggregate, literal, explode_records, project, quoted
from airtally.operators.ranking import summarize_value_counts, count_values
from airtally.schema import KEY, MEASURES

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def table_shape(df: DataFrame) -> DataFrame:
    """Return the row and column counts."""
    return aggregate(df, n_rows="count(*)", n_cols=str(len(df.columns)))


def profile_schema(df: DataFrame) -> DataFrame:
    """Return each column's data type and non-null count, along with the table's shape."""
    return describe_columns(
        df, df.dtypes, "count(*)", lambda name: f"count({quoted(name)})"
    )


def describe_columns(
    df: DataFrame,
    dtypes: Sequence[tuple[str, str]],
    row_count_expr: str,
    non_null_expr: Callable[[str], str],
) -> DataFrame:
    """Build ``profile_schema`` rows for ``dtypes`` by evaluating the count expressions over ``df``."""
    count_exprs = {f"_{i}": non_null_expr(name) for i, (name, _) in enumerate(dtypes)}
    profile_expr = explode_records(
        {
            "column_name": literal(name),
            "dtype": literal(dtype),
            "n_rows": "n",
            "non_null": f"_{i}",
        }
        for i, (name, dtype) in enumerate(dtypes)
    )
    return project(
        aggregate(df, n=row_count_expr, **count_exprs),
        profile_expr,
        n_cols=str(len(dtypes)),
    )


def describe_numeric(df: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles, skipping all-null columns."""
    return summarize_value_counts(count_values(df, columns), QUARTILES)


def distinct_labels(df: DataFrame, column: str = "city") -> DataFrame:
    """Return a column's distinct non-null values in sorted order."""
    return df.select(column).dropna().distinct().orderBy(column)


def sort_readings(readings: DataFrame) -> DataFrame:
    """Sort by city and timestamp. Only exports need this; operators do not require sorted input."""
    return readings.orderBy(*KEY)


def preview(df: DataFrame, n_rows: int = 20, order: str = "ingest_seq") -> DataFrame:
    """Return the first ``n_rows`` rows, in ingestion order by default."""
    return df.orderBy(order).limit(n_rows)
