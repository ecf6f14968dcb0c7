"""Test the physical plan properties that determine whether a job scales."""

import re

import pytest
from airtally.operators.lookup import join_summary, join_lookup
from airtally.queries import (
    analyses,
    cleaning,
    dashboard,
    health,
    ingestion,
    quality,
    steps,
)
from airtally.sources import tables
from tests.expected import EXPECTED_SQL
from tests.support import (
    assert_matches_sql,
    make_input_df,
    reading,
    settings,
    shuffled_bytes,
)


def get_physical_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (analyses.avg_pm25_by_city, ["city", "pm2_5"]),
        (
            dashboard.weather_factor_split,
            ["city", "temperature_2m", "relative_humidity_2m"],
        ),
        (health.rain_washout, ["city", "timestamp", "precipitation", "pm2_5"]),
        (steps.hourly_grid, ["city", "timestamp", "alias", "city"]),
    ],
)
def test_prunes_columns_and_scans_each_table_once(
    spark, small_dir, capsys, query, columns
):
    read_schemas = re.findall(
        r"ReadSchema: struct<(.*)>", get_physical_plan(query(spark, small_dir), capsys)
    )
    assert re.findall(r"(\w+):", ",".join(read_schemas)) == columns


@pytest.fixture
def as_if_large(monkeypatch):
    """Treat all text tables as large so they are not repartitioned across cores on read."""
    monkeypatch.setattr(tables, "SMALL_BYTES_PER_CORE", 0)


@pytest.mark.parametrize(
    "query", [steps.ingest, steps.union_readings, cleaning.dedup_readings]
)
def test_large_text_table_path_matches_reference_sql(
    spark, small_dir, as_if_large, query
):
    assert_matches_sql(query(spark, small_dir), EXPECTED_SQL[query], small_dir)


def test_only_small_text_tables_are_repartitioned(spark, small_dir, capsys, request):
    assert "Exchange" in get_physical_plan(
        tables.Tables(spark, small_dir).raw_readings, capsys
    )
    request.getfixturevalue("as_if_large")
    assert "Exchange" not in get_physical_plan(
        tables.Tables(spark, small_dir).raw_readings, capsys
    )


def test_ingest_scans_once_and_shuffles_only_before_explode(
    spark, small_dir, capsys, as_if_large
):
    nodes = re.findall(
        r"^\(\d+\) (\w+)",
        get_physical_plan(steps.ingest(spark, small_dir), capsys),
        re.MULTILINE,
    )
    assert nodes.count("Scan") == nodes.count("Exchange") == 1
    assert nodes.index("Exchange") < nodes.index("Generate")


def test_cleaning_shuffles_readings_three_times(spark, data_dir, as_if_large):
    with shuffled_bytes(spark) as stage_bytes:
        cleaning.clean_readings(spark, data_dir)
    assert stage_bytes[1] > stage_bytes[0] / 2 > stage_bytes[2], stage_bytes


def test_filters_are_pushed_down_to_scan(spark, small_dir, capsys):
    assert "GreaterThan(precipitation,0.0)" in get_physical_plan(
        analyses.rainy_hours(spark, small_dir), capsys
    )


@pytest.mark.parametrize(
    "query",
    [
        ingestion.feed_requests,
        ingestion.backfill_from_uploads,
        cleaning.suggest_city_aliases,
        quality.stuck_sensor_runs,
        dashboard.peak_by_city,
        health.neighbour_correlation,
        steps.ingest,
        steps.interpolate_linear,
    ],
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(
    spark, small_dir, capsys, tiny_slices, query
):
    main_plan = get_physical_plan(query(spark, small_dir), capsys).split(
        "===== Subqueries"
    )[0]
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python|Pandas|Arrow", main_plan
    )


def test_lookup_join_salts_skewed_key_when_too_large_to_broadcast(spark):
    readings_df = make_input_df(
        spark, "published_readings", [reading(hour) for hour in range(2000)]
    )
    locations_df = make_input_df(spark, "locations", [("Arden", 1.0, 2.0, 0)])
    large_scale_conf = {
        "spark.sql.autoBroadcastJoinThreshold": 1,
        "spark.sql.adaptive.enabled": False,
    }
    with settings(spark, large_scale_conf):
        joined_df = join_lookup(
            readings_df, locations_df, "city", spread_by="timestamp"
        )
        partitions_df = (
            joined_df.selectExpr("spark_partition_id() AS task", "lat")
            .groupBy("task")
            .sum("lat")
        )
        partition_sizes = [row[1] for row in partitions_df.collect()]
    assert sum(partition_sizes) == 2000 and max(partition_sizes) < 700


def test_summary_join_uses_aqe_skew_join(spark, capsys):
    skewed_df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "greatest(id, 60000) DIV 10 AS k", "id"
    )
    large_scale_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
    }
    with settings(spark, large_scale_conf):
        joined_df = join_summary(skewed_df, skewed_df.groupBy("k").count(), ["k"])
        assert len(joined_df.collect()) == 90_000
    assert "skew=true" in get_physical_plan(joined_df, capsys)
