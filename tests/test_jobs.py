"""Tests for batch job outputs, write validation and restart behaviour."""

import json
from functools import partial
from pathlib import Path

import pandas as pd
import pytest
from airtally.queries import (
    analyses,
    cleaning,
    dashboard,
    dashboard_sql,
    ingestion,
    ingestion_sql,
)
from airtally.sources.destination import Destination
from airtally.sources.feeds import FetchPolicy, fetch_payloads
from tests.odd_tables import FEEDS, make_response_body
from tests.support import (
    to_raw_readings,
    assert_matches_sql,
    at,
    reading,
    collect_sorted_rows,
    write_tables,
)


def read_csv_output(output_dir: str) -> pd.DataFrame:
    part_files = sorted(Path(output_dir).glob("part-*.csv"))
    return pd.concat(
        pd.read_csv(path, dtype=str, keep_default_na=False) for path in part_files
    )


def read_report(destination, name: str) -> dict:
    return json.loads(Path(destination.path(f"reports/{name}.json")).read_text())


def test_failed_fetch_is_retried_and_processed_end_to_end(spark, tmp_path):
    locations = [("Arden", 1.0, 2.0, 0), ("Brill", 3.5, 4.0, 0)]
    data_dir = write_tables(tmp_path, locations=locations, feeds=FEEDS[:2])
    for output_table in ("feed_responses", "published_readings"):
        (tmp_path / f"{output_table}.parquet").unlink()
    destination = Destination(spark, data_dir)
    policy = FetchPolicy(max_attempts=2, first_pause_seconds=0)
    weather_body, air_quality_body = (
        make_response_body(feed, ["2024-01-01T00:00"])
        for feed in ("weather", "air_quality")
    )

    def healthy_transport(url, timeout_seconds):
        return 200, weather_body if "weather" in url else air_quality_body

    def partially_failing_transport(url, timeout_seconds):
        if "air" in url and "latitude=3.5" in url:
            raise TimeoutError()
        return healthy_transport(url, timeout_seconds)

    def make_fetcher(transport):
        return partial(fetch_payloads, transport=transport, policy=policy)

    first_fetch_df = ingestion.fetch_feed_responses(
        spark, data_dir, destination, make_fetcher(partially_failing_transport)
    )
    assert first_fetch_df.select("response_id").distinct().count() == 5
    assert read_report(destination, "fetch") == {
        "requests": 4,
        "attempts": 5,
        "answered": 3,
    }
    assert collect_sorted_rows(ingestion.pending_requests(spark, data_dir)) == [
        ("Brill", "air_quality", 2, None)
    ]

    assert (
        ingestion.fetch_pending_responses(
            spark, data_dir, destination, make_fetcher(healthy_transport)
        ).count()
        == 1
    )
    extracted_df = ingestion.extract_raw_readings(spark, data_dir, destination)
    assert collect_sorted_rows(extracted_df, "city", "ozone") == [
        ("Arden", 40),
        ("Brill", 40),
    ]

    cleaning.refresh_end_to_end(spark, data_dir, destination)
    assert collect_sorted_rows(analyses.avg_pm25_by_city(spark, data_dir)) == [
        ("Arden", 10),
        ("Brill", 10),
    ]


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_fetches_only_pending_requests_and_retries_unusable_responses(
    spark, request, destination, folder
):
    data_dir = request.getfixturevalue(folder)
    fetched_df = ingestion.fetch_pending_responses(spark, data_dir, destination)
    assert_matches_sql(
        fetched_df.drop("response_id"), ingestion_sql.COMPLETED_REQUESTS, data_dir
    )

    existing_df = spark.read.parquet(f"{data_dir}/feed_responses.parquet")
    updated_df = spark.read.schema(existing_df.schema).parquet(
        destination.path("feed_responses.parquet")
    )
    assert (
        existing_df.union(fetched_df.select(existing_df.columns))
        .exceptAll(updated_df)
        .isEmpty()
    )
    assert (
        collect_sorted_rows(fetched_df, "response_id")[0]
        > collect_sorted_rows(existing_df, "response_id")[-1]
    )
    unusable_keys = collect_sorted_rows(fetched_df.where("NOT usable"), "city", "feed")
    refetched_df = ingestion.fetch_pending_responses(spark, data_dir, destination)
    assert collect_sorted_rows(refetched_df, "city", "feed") == unusable_keys


def test_successive_upserts_preserve_earlier_batches(spark, tmp_path, destination):
    for hours in ((10, 11), (20, 21)):
        raw_rows = to_raw_readings(list(map(reading, hours)))
        data_dir = write_tables(
            tmp_path / str(hours[0]),
            raw_readings=raw_rows,
            published_readings=[reading(0)],
        )
        merged_df = cleaning.upsert_published_readings(spark, data_dir, destination)
    assert collect_sorted_rows(merged_df, "timestamp") == [
        (at(hour),) for hour in (0, 10, 11, 20, 21)
    ]


def test_dashboard_refresh_overwrites_every_table(
    spark, small_dir, odd_dir, destination
):
    for data_dir in (small_dir, odd_dir):
        dashboard.dashboard_refresh(spark, data_dir, destination)
    for (
        name
    ) in "pollutant_kpis pollutant_trend peak_by_city weather_factor_split geo_hotspots".split():
        expected_sql = getattr(dashboard_sql, name.upper())
        assert_matches_sql(spark.table(f"test_output.{name}"), expected_sql, odd_dir)
