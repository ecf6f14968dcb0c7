"""Test streaming queries with out-of-order data, restarts and crashes."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from airtally.queries import analyses, ingestion_sql, live, steps
from airtally.sources import folded
from airtally.sources.folded import ReducedTable, GroupedTable
from airtally.sources.tables import Tables
from airtally.streaming import monitors, sinks
from tests.expected import EXPECTED_SQL
from tests.odd_tables import make_response_body, make_edge_case_tables
from tests.support import (
    make_arrow_table,
    to_raw_readings,
    assert_matches_sql,
    at,
    reading,
    collect_sorted_rows,
    write_tables,
)

SOURCES = {
    live.stream_extract_readings: "feed_responses",
    live.stream_stage_uploads: "csv_uploads",
    live.stream_upsert_readings: "raw_readings",
    live.stream_clean_readings: "raw_readings",
    live.stream_daily_pollution: "raw_readings",
    live.stream_quality_counters: "raw_readings",
    live.stream_current_conditions: "raw_readings",
    live.stream_outage_alerts: "raw_readings",
    live.stream_smog_alerts: "published_readings",
    live.stream_heat_spells: "published_readings",
}


class FileStreamHarness:
    """Append files to a source table one at a time and run the streaming query that reads it."""

    def __init__(self, query, destination):
        self.query = query
        self.destination = destination
        self.table = SOURCES[query]
        self.data_dir = write_tables(
            Path(destination.folder).with_name("data"), **make_edge_case_tables()
        )
        self.inbox = Path(self.data_dir, f"{self.table}.parquet")
        self.inbox.unlink()
        self.inbox.mkdir()

    def add(self, rows: list) -> None:
        staging_path = self.inbox.with_name("incoming")
        pq.write_table(make_arrow_table(self.table, rows), staging_path)
        staging_path.rename(self.inbox / f"{len(list(self.inbox.iterdir()))}.parquet")

    def deliver(self, rows: list):
        self.add(rows)
        return self.catch_up()

    def catch_up(self):
        return self.query(self.destination.spark, self.data_dir, self.destination)

    def forget_commit(self, batch_id: int) -> None:
        """Delete a batch's checkpoint commit to simulate a crash between its writes and its commit."""
        (commits_dir,) = Path(self.destination.path("progress")).glob("*/commits")
        for filename in (f"{batch_id}", f".{batch_id}.crc"):
            (commits_dir / filename).unlink()


@pytest.mark.parametrize("query", SOURCES)
def test_results_are_independent_of_batching_order_and_replays(destination, query):
    harness = FileStreamHarness(query, destination)
    rows = make_edge_case_tables()[SOURCES[query]]
    random.Random(0).shuffle(rows)
    harness.deliver(rows[0::3])
    harness.deliver(rows[1::3])
    harness.forget_commit(1)
    assert_matches_sql(
        harness.deliver(rows[2::3]), EXPECTED_SQL[query], harness.data_dir
    )


def test_invalid_retry_retracts_readings_and_is_quarantined(destination):
    harness = FileStreamHarness(live.stream_extract_readings, destination)
    responses = [
        (i, at(0), "Arden", feed, make_response_body(feed, ["t"]))
        for i, feed in enumerate(("weather", "air_quality"))
    ]
    assert harness.deliver(responses).count() == 1
    assert (
        harness.deliver([(5, at(0), "Arden", "weather", '{"reason": "busy"}')]).count()
        == 0
    )
    quarantined_df = sinks.AppendTable(destination, "live/unusable_responses").read()
    assert collect_sorted_rows(quarantined_df, "response_id", "reason") == [(5, "busy")]


def test_streamed_uploads_are_staged_exactly_once(destination):
    harness = FileStreamHarness(live.stream_stage_uploads, destination)
    uploads = make_edge_case_tables()["csv_uploads"]
    harness.deliver(uploads[::2])
    harness.forget_commit(0)
    harness.deliver(uploads[1::2])
    staged_df = sinks.AppendTable(destination, "live/staging_air_weather").read()
    assert_matches_sql(staged_df, ingestion_sql.STAGED_LINES, harness.data_dir)


def test_clean_table_updates_when_hourly_grid_and_median_change(destination):
    harness = FileStreamHarness(live.stream_clean_readings, destination)
    initial_readings = [
        reading(0, "Brill", ozone=None),
        reading(1, ozone=10),
        reading(3, ozone=10),
    ]
    rows = to_raw_readings(
        [*initial_readings, reading(0.5, ozone=50), reading(0, "Crale", ozone=50)]
    )
    assert harness.deliver(rows[:1]).count() == 0
    assert collect_sorted_rows(harness.deliver(rows[1:3]), "timestamp", "ozone") == [
        (at(h), 10) for h in range(4)
    ]
    assert collect_sorted_rows(
        harness.deliver(rows[3:]), "city", "timestamp", "ozone"
    ) == [
        ("Arden", at(0.5), 50),
        *(("Arden", at(hour), 10) for hour in (1, 1.5, 2.5, 3)),
        ("Brill", at(0), 30),
        ("Crale", at(0), 50),
    ]


def test_new_readings_rewrite_only_recent_clean_rows(spark, destination):
    rng = random.Random(2)
    harness = FileStreamHarness(live.stream_clean_readings, destination)

    def make_sparse_reading(hour: float, city: str) -> dict:
        ozone = (
            None
            if city == "Crale" or rng.random() < 0.7
            else rng.choice([40, 40, 40, 90, 10])
        )
        pm10 = None if city == "Brill" and 170 < hour < 250 else rng.uniform(0, 50)
        return reading(hour, city, ozone=ozone, pm10=pm10)

    hours = [-0.25] + [
        hour for hour in range(300) if rng.random() < 0.8 and hour % 24 > 1
    ]
    rows = to_raw_readings(
        [
            make_sparse_reading(hour, city)
            for hour in hours
            for city in ("Arden", "Brill", "Crale")
        ]
    )
    late_row = rows.pop(len(rows) // 2)
    split_index = len(rows) * 4 // 5
    harness.deliver(rows[:split_index])
    harness.deliver(rows[split_index:])
    harness.forget_commit(1)
    assert_matches_sql(
        harness.catch_up(), EXPECTED_SQL[harness.query], harness.data_dir
    )
    changes_df = spark.read.parquet(
        destination.path("live/clean_air_weather/rows")
    ).filter("_batch = 1")
    assert collect_sorted_rows(changes_df, "timestamp")[0][0] > at(5 * 24)
    assert_matches_sql(
        harness.deliver([late_row]), EXPECTED_SQL[harness.query], harness.data_dir
    )


def test_recovers_from_crash_between_table_writes(destination, monkeypatch):
    harness = FileStreamHarness(live.stream_daily_pollution, destination)
    original_merge = ReducedTable.merge
    rows = to_raw_readings(
        [reading(0, pm2_5=90), reading(24, pm2_5=-4), reading(0, pm2_5=None)]
    )

    def crash_on_daily_table(table, *args):
        if table.folder.endswith("daily_pollution"):
            raise InterruptedError()
        original_merge(table, *args)

    harness.deliver(rows[:2])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ReducedTable, "merge", crash_on_daily_table)
        harness.deliver(rows[2:])
    assert collect_sorted_rows(harness.catch_up()) == [
        ("Arden", at(24).date(), 1, 0, 0, True)
    ]


def test_late_readings_retract_outage_alert(destination):
    harness = FileStreamHarness(live.stream_outage_alerts, destination)
    rows = to_raw_readings([reading(0), reading(6), reading(3)])
    assert collect_sorted_rows(harness.deliver(rows[:2])) == [
        ("Arden", at(0), at(6), 6)
    ]
    assert collect_sorted_rows(harness.deliver(rows[2:])) == []


def test_running_stream_includes_arbitrarily_late_readings(spark, destination):
    harness = FileStreamHarness(live.stream_smog_alerts, destination)
    source_df = Tables(spark, harness.data_dir).stream("published_readings")
    job = monitors.live_smog_alerts(source_df, destination)
    smog_readings = [
        reading(hour, pm2_5=90)
        for start in (0, 720)
        for hour in range(start, start + 18)
    ]
    query = job.follow(every="0 seconds")
    try:
        for rows in (smog_readings, [reading(800)], [reading(0.5, pm2_5=-999)]):
            harness.add(rows)
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(spark.table(job.name), "window_start", "n_readings") == [
        (at(714), 18),
        (at(720), 18),
    ]


def test_grouped_table_is_consistent_after_compaction_and_slot_reuse(
    spark, destination, monkeypatch
):
    monkeypatch.setattr(folded, "COMPACT_AT", 3)
    table, expected, rng = (
        GroupedTable(destination, "groups", ["k"]),
        [],
        random.Random(1),
    )
    for batch_id in range(8):
        replaced_keys = rng.sample(range(5), 3)
        rows = [(k, batch_id) for k in rng.choices(replaced_keys, k=3)]
        expected = sorted(
            [row for row in expected if row[0] not in replaced_keys] + rows
        )
        keys_df = spark.createDataFrame(zip(replaced_keys), ["k"])
        table.replace(batch_id, spark.createDataFrame(rows, ["k", "v"]), keys_df)
        assert collect_sorted_rows(table.read()) == expected
    assert len(list(Path(destination.path("groups")).glob("rows/*/slot=*"))) == 5
    with pytest.raises(RuntimeError, match="does not belong"):
        table.replace(0, table.read())


def test_compaction_rewrites_only_changed_partitions(spark, destination, monkeypatch):
    monkeypatch.setattr(folded, "COMPACT_AT", 3)
    harness = FileStreamHarness(live.stream_upsert_readings, destination)
    history = [
        reading(24 * day, city)
        for day in range(0, 28, 7)
        for city in ("Arden", "Brill", "Crale")
    ]
    rows = to_raw_readings(
        history + [reading(24 * 21, ozone=ozone) for ozone in range(3)]
    )

    def list_data_files() -> set[Path]:
        return set(Path(destination.path("live/readings")).rglob("*.parquet"))

    harness.deliver(rows[: len(history)])
    initial_files = list_data_files()
    for revision in rows[len(history) :]:
        result_df = harness.deliver([revision])
    assert_matches_sql(result_df, EXPECTED_SQL[harness.query], harness.data_dir)
    assert (
        initial_files < list_data_files()
        and len({file.parents[1] for file in list_data_files() - initial_files}) == 1
    )
    assert len(result_df.inputFiles()) == len(initial_files) + 1


def test_new_city_skips_old_partitions_and_live_table_is_queryable(
    spark, destination, monkeypatch
):
    harness = FileStreamHarness(live.stream_clean_readings, destination)
    rows = to_raw_readings(
        [*map(reading, range(0, 24 * 30, 12)), reading(24 * 29, "Newly", pm2_5=7)]
    )
    harness.deliver(rows[:-1])
    original_read = ReducedTable.read
    scanned_files = set()

    def read_and_track_files(table, scope=folded.EVERYTHING, as_of=None):
        df = original_read(table, scope, as_of)
        if scope is not folded.EVERYTHING and "timestamp" in df.columns:
            scanned_files.update(file for file in df.inputFiles() if "/rows/" in file)
        return df

    monkeypatch.setattr(ReducedTable, "read", read_and_track_files)
    assert_matches_sql(
        harness.deliver(rows[-1:]), EXPECTED_SQL[harness.query], harness.data_dir
    )
    assert collect_sorted_rows(spark.read.parquet(*scanned_files), "timestamp")[0][
        0
    ] > at(24 * 22)

    assert_matches_sql(
        spark.table("live_clean_readings"),
        EXPECTED_SQL[harness.query],
        harness.data_dir,
    )
    assert_matches_sql(
        steps.read_table(spark, destination.folder),
        EXPECTED_SQL[harness.query],
        harness.data_dir,
    )
    assert collect_sorted_rows(
        analyses.avg_pm25_by_city(spark, destination.folder)
    ) == [("Arden", 10), ("Newly", 7)]
