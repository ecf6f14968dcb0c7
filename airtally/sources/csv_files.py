"""Read and write CSV files with headers, using options that round-trip losslessly."""

from pyspark.sql import DataFrame, SparkSession

from airtally.functions.numeric import pack_sort_key
from airtally.functions.sql import project
from airtally.operators.lineage import Measured
from airtally.operators.lookup import join_lookup
from airtally.operators.standardize import normalize_columns
from airtally.schema import KEY, READING_COLUMNS

# Standard CSV quoting. Spark's defaults would trim strings and truncate timestamps to milliseconds.
DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# By default, a quoted empty string is read as null. With a null sentinel that never occurs in the
# data, only unquoted empty fields are read as null.
_SENTINEL_CHAR = "\uffff"


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a directory with one CSV file per partition."""
    df.write.options(**DIALECT, timestampNTZFormat=TIME_FORMAT).mode("overwrite").csv(
        path
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    multi_line: bool = False,
    line_end: str | None = None,
) -> DataFrame:
    """Read a CSV file or directory as string columns, or with a schema that the header must match.

    Lines may end in LF or CRLF. ``multi_line`` allows line breaks in quoted fields, but each file is
    then read by a single task. Embedded line breaks are preserved exactly only if ``line_end`` is set.
    """
    reader = spark.read.options(
        **DIALECT, multiLine=multi_line, enforceSchema=False, nullValue=_SENTINEL_CHAR
    )
    return reader.csv(path, schema=schema, lineSep=line_end)


def read_as_uploads(spark: SparkSession, path: str, first_id: int = 0) -> DataFrame:
    """Read files as ``csv_uploads`` rows, with IDs increasing in order of modification time."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .orderBy("modificationTime", "path")
        .selectExpr(
            f"{first_id} + monotonically_increasing_id() AS upload_id",
            "substring_index(path, '/', -1) AS file_name",
            "make_valid_utf8(string(content)) AS content",
        )
    )


def read_raw_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read CSV files that share a header as raw readings, ordering ``ingest_seq`` by file name and line.

    Columns are matched by normalized name. Unknown columns are ignored, and missing measures are null.
    """
    raw_df = read_csv(spark, path, multi_line=multi_line)
    # Spark assigns file splits to tasks by size, so row IDs follow file order only within a split.
    row_index_expr = "(monotonically_increasing_id() & 8589934591)"
    position_expr = pack_sort_key(
        "_metadata.file_block_start", row_index_expr, digits=10
    )
    df = normalize_columns(
        project(raw_df, "*", _file="_metadata.file_path", _in_file=position_expr)
    )
    if missing_keys := [name for name in KEY if name not in df.columns]:
        raise ValueError(f"{path} has no column {' and no column '.join(missing_keys)}")

    files_df = project(
        spark.read.format("binaryFile").load(path), "path", _file="_metadata.file_path"
    )
    sorted_files_df = files_df.coalesce(1).sortWithinPartitions("path")
    file_ids_df = project(
        sorted_files_df, "_file", _file_no="monotonically_increasing_id()"
    )
    return project(
        join_lookup(
            df,
            Measured.of(file_ids_df, "octet_length(_file) + 24"),
            "_file",
            spread_by="_in_file",
        ),
        ingest_seq=pack_sort_key("_file_no", "_in_file", digits=26),
        **{
            name: name if name in df.columns else "string(NULL)"
            for name in READING_COLUMNS
        },
    )
