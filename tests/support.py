"""Test helpers for building small inputs and comparing Spark results with DuckDB."""

import math
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame

from airtally.schema import TABLE_SCHEMAS

MONDAY = datetime(2024, 1, 1)

DEFAULT_MEASURE_VALUES = {
    "temperature_2m": 20.0,
    "relative_humidity_2m": 50.0,
    "precipitation": 0.0,
    "wind_speed_10m": 5.0,
    "surface_pressure": 1000.0,
    "pm2_5": 10.0,
    "pm10": 500.0,
    "nitrogen_dioxide": 15.0,
    "ozone": 40.0,
}

_ARROW_TYPES = {
    "STRING": pa.string(),
    "DOUBLE": pa.float64(),
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "ARRAY<STRING>": pa.list_(pa.string()),
}
_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def at(hours: float) -> datetime:
    """Return the timestamp `hours` hours after midnight on the reference Monday."""
    return MONDAY + timedelta(hours=hours)


def reading(hours: float, city: str = "Arden", **measures) -> dict:
    """Build a typed reading, using default values for omitted measures."""
    return {"city": city, "timestamp": at(hours), **DEFAULT_MEASURE_VALUES, **measures}


def to_raw_readings(readings: list[dict]) -> list[dict]:
    """Convert readings to raw string rows, assigning `ingest_seq` in input order."""
    return [
        {"ingest_seq": 10 * i}
        | {k: None if v is None else str(v) for k, v in row.items()}
        for i, row in enumerate(readings)
    ]


def make_arrow_table(table_name: str, rows: list) -> pa.Table:
    """Build an Arrow table from dicts or tuples using the named input table's schema."""
    fields = (field.split() for field in TABLE_SCHEMAS[table_name].split(", "))
    schema = pa.schema({column: _ARROW_TYPES[dtype] for column, dtype in fields})
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_input_df(spark, table_name: str, rows: list) -> DataFrame:
    """Build a DataFrame from rows using the named input table's schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_tables(data_dir: Path, **tables: list) -> str:
    """Write every input table as Parquet and return the directory path. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return _sort_rows(map(tuple, df.select(*columns or "*").collect()))


def collect_in_time_order(df: DataFrame, column: str) -> list:
    """Collect one column's values, ordered by city and timestamp."""
    return [row[-1] for row in collect_sorted_rows(df, "city", "timestamp", column)]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the same columns, types and rows as `sql` run in DuckDB on `data_dir`."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, expected_types, strict=True))
        assert_same_rows(df.collect(), expected.fetchall())


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, allowing for floating-point summation error."""
    actual = _sort_rows(map(tuple, actual))
    expected = _sort_rows(map(tuple, expected))
    for actual_row, expected_row in zip(actual, expected):
        assert all(map(_is_close, actual_row, expected_row)) and len(actual_row) == len(
            expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


@contextmanager
def settings(spark, values: dict):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-9)
    return got == wanted


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row):
        return [
            (v is not None, round(v, 5) if isinstance(v, float) else v) for v in row
        ]

    return sorted(rows, key=sort_key)


@contextmanager
def shuffled_bytes(spark):
    """Yield a list that is filled on exit with the block's shuffle write bytes per stage, largest first."""
    sc = spark.sparkContext
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    existing_job_ids = set(tracker.getJobIdsForGroup())
    write_bytes = []
    yield write_bytes
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    bytes_by_stage = {}
    for job_id in set(tracker.getJobIdsForGroup()) - existing_job_ids:
        job_bytes_by_stage = {
            i: _get_stage_shuffle_bytes(status_store, i)
            for i in tracker.getJobInfo(job_id).stageIds
        }
        n_retained_stages = sum(
            size is not None for size in job_bytes_by_stage.values()
        )
        assert (
            n_retained_stages >= status_store.job(job_id).numCompletedStages()
        ), "Spark has forgotten a stage that ran"
        bytes_by_stage |= job_bytes_by_stage
    write_bytes += sorted((size or 0 for size in bytes_by_stage.values()), reverse=True)


def _get_stage_shuffle_bytes(status_store, stage_id: int) -> int | None:
    """Return the stage's shuffle write bytes, or None if it was evicted from the status store.

    Spark evicts skipped stages first, and those write no shuffle data.
    """
    try:
        return status_store.lastStageAttempt(stage_id).shuffleWriteBytes()
    except Py4JJavaError as error:
        if (
            error.java_exception.getClass().getName()
            != "java.util.NoSuchElementException"
        ):
            raise
        return None
