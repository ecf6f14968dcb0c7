"""Test the shuffle volume of large jobs relative to a single shuffle of their input."""

import random
from functools import reduce

from pyspark.sql import DataFrame
from airtally.operators.cleaning import CleaningPipeline
from airtally.operators.series import SLICE_ROWS_SETTING
from airtally.queries import cleaning_sql, quality, quality_sql
from airtally.sources.csv_files import write_csv
from airtally.sources.tables import Tables
from airtally.streaming.clean import live_clean_readings
from tests.support import (
    DEFAULT_MEASURE_VALUES,
    to_raw_readings,
    assert_matches_sql,
    make_input_df,
    reading,
    settings,
    shuffled_bytes,
    write_tables,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


def generate_varied_readings(n_cities: int, hours: range) -> list[dict]:
    """Generate synthetic readings with enough variation that compression does not hide their size."""
    rng = random.Random(1)
    return [
        reading(
            hour,
            f"Town {city}",
            **{
                m: round(v + rng.uniform(0, 30), 1)
                for m, v in DEFAULT_MEASURE_VALUES.items()
            },
        )
        for city in range(n_cities)
        for hour in hours
    ]


def measure_single_shuffle_bytes(df) -> int:
    with shuffled_bytes(df.sparkSession) as stage_bytes:
        df.repartition("city", "timestamp").write.format("noop").mode(
            "overwrite"
        ).save()
    return sum(stage_bytes)


def test_shuffles_are_measured_after_spark_evicts_skipped_stages(spark):
    shuffled_dfs = (
        spark.range(i, i + 1, numPartitions=1).repartition(1) for i in range(30)
    )
    union_df = reduce(DataFrame.union, shuffled_dfs).coalesce(1)
    with shuffled_bytes(spark) as stage_bytes:
        for _ in range(50):
            union_df.collect()
    assert len(stage_bytes) > 1000 and sum(size > 0 for size in stage_bytes) == 30


def test_cleaning_stream_shuffles_first_batch_three_times(spark, tmp_path, destination):
    rows_with_gaps = [
        row for i, row in enumerate(generate_varied_readings(80, range(400))) if i % 100
    ]
    data_dir = write_tables(
        tmp_path / "data", raw_readings=to_raw_readings(rows_with_gaps)
    )
    tables = Tables(spark, data_dir)
    job = live_clean_readings(
        tables.read("raw_readings"), tables.city_aliases, destination
    )
    with shuffled_bytes(spark) as stage_bytes:
        job.update(job.stream, 0)
    assert stage_bytes[2] > stage_bytes[0] / 2 > stage_bytes[3], stage_bytes
    assert_matches_sql(job.result(), cleaning_sql.CLEAN_READINGS, data_dir)


def test_duplicates_are_aggregated_before_shuffle(spark):
    raw_df = make_input_df(
        spark, "raw_readings", to_raw_readings([reading(0)] * 50_000 + [reading(1)])
    )
    with settings(spark, {SLICE_ROWS_SETTING: 1000}), shuffled_bytes(
        spark
    ) as stage_bytes:
        (counts,) = (
            CleaningPipeline(raw_df, make_input_df(spark, "city_aliases", []))
            .report_by_city()
            .collect()
        )
    assert (counts.n_loaded, counts.n_exact_duplicates, counts.n_clean) == (
        50_001,
        49_999,
        2,
    )
    assert sum(stage_bytes) < measure_single_shuffle_bytes(raw_df) / 10, stage_bytes


def test_interpolation_trials_are_not_exploded_and_span_batches_and_blocks(
    spark, tmp_path, capsys
):
    rows = [
        row for i, row in enumerate(generate_varied_readings(2, range(600))) if i % 170
    ]
    rows = [row if i % 45 else row | {"ozone": None} for i, row in enumerate(rows)]
    data_dir = write_tables(tmp_path, raw_readings=to_raw_readings(rows))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 11}):
        errors_df = quality.interpolation_error_by_gap(spark, data_dir)
        errors_df.explain()
        assert capsys.readouterr().out.count("Generate ") == 1
        assert_matches_sql(errors_df, quality_sql.INTERPOLATION_ERRORS, data_dir)
