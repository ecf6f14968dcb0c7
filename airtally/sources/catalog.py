"""Spark catalog tables with atomic overwrites."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airtally.functions.sql import literal, quoted
from airtally.sources import files
from airtally.sources.versions import Audit, VersionStore


def ensure_database(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create the database if it does not exist."""
    location_clause = (
        f" LOCATION {literal(files.qualify_path(spark, location))}" if location else ""
    )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(name)}{location_clause}")


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a table by its unqualified or database-qualified name."""
    return spark.table(quote_identifier(name))


def write_table(
    df: DataFrame, name: str, table_dir: str, audit: Audit | None = None
) -> DataFrame:
    """Overwrite the Parquet table under ``table_dir`` and read it back.

    Uses write-audit-publish: rows are written as a new version and passed to ``audit``. The table
    switches to that version only if the audit does not raise, so readers never see a mix of versions.
    """
    spark = df.sparkSession
    store = VersionStore(spark, table_dir)
    current_version = store.latest()
    if current_version is not None:
        # If a run failed just before publishing, the catalog still points to the slot about to be reused.
        reopen_table(spark, name, table_dir)
    next_version = 0 if current_version is None else current_version + 1
    store.write(next_version, df, audit)
    return attach_table(spark, name, store.path(next_version), df.schema)


def reopen_table(spark: SparkSession, name: str, table_dir: str) -> DataFrame:
    """Register the latest version that ``write_table`` wrote to ``table_dir`` in this session's catalog."""
    store = VersionStore(spark, table_dir)
    version = store.latest()
    if version is None:
        raise FileNotFoundError(f"no table has been written to {table_dir}")
    return attach_table(spark, name, store.path(version), store.schema(version))


def attach_table(
    spark: SparkSession, name: str, path: str, schema: StructType
) -> DataFrame:
    """Register existing Parquet files as an external table without copying or modifying them."""
    table = quote_identifier(name)
    location = literal(files.qualify_path(spark, path))
    columns_ddl = ", ".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}" for field in schema
    )
    create_sql = (
        f"CREATE TABLE {table} ({columns_ddl}) USING parquet LOCATION {location}"
    )
    if not spark.catalog.tableExists(table):
        spark.sql(create_sql)
    elif spark.catalog.getTable(table).tableType != "EXTERNAL":
        raise ValueError(
            f"{name} is a view or owns its files, so it will not be replaced"
        )
    elif spark.table(table).schema.simpleString() == schema.simpleString():
        spark.sql(f"ALTER TABLE {table} SET LOCATION {location}")
    else:
        spark.sql(f"DROP TABLE {table}")
        spark.sql(create_sql)
    return spark.table(table)


def quote_identifier(name: str) -> str:
    """Quote an unqualified or database-qualified name for use in SQL."""
    return ".".join(map(quoted, name.split(".")))
