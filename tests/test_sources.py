"""Test CSV, catalog and JDBC round trips, and feed fetching with a stubbed network."""

import io
import urllib.error
import urllib.request
from pathlib import Path

import pytest

from airtally.operators.dedup import dedup_keep_last
from airtally.sources import catalog, csv_files, feeds
from airtally.sources.destination import Destination
from airtally.sources.jdbc import Database
from tests.support import (
    assert_same_rows,
    at,
    make_input_df,
    reading,
    collect_sorted_rows,
    settings,
)

EDGE_CASE_READINGS = [
    reading(0, ' spaced, "quoted" \\ ', ozone=0.1 + 0.2),
    reading(1 / 3_600_000_000, "two\nlines", ozone=1e-300),
    reading(69 * 24 + 2.5, "Шел'😀", ozone=None),
    reading(0, "#hash"),
    reading(0, "\ufeffreturn\r\nand\rmore\\"),
    reading(0, ""),
    reading(0, '""'),
    reading(0, None),
]


def test_csv_round_trip_is_lossless(spark, tmp_path):
    input_df = make_input_df(spark, "published_readings", EDGE_CASE_READINGS)
    for df in (input_df.limit(1), input_df):
        csv_files.write_csv(df, str(tmp_path / "out"))
    loaded_df = Destination(spark, str(tmp_path)).read_csv(
        "out", input_df.schema.toDDL()
    )
    assert collect_sorted_rows(loaded_df) == collect_sorted_rows(input_df)


@pytest.mark.parametrize("multi_line", [False, True])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_reader_handles_lf_and_crlf(spark, tmp_path, multi_line, line_end):
    lines = [
        "\ufeffCITY,Note,Timestamp,Ozone",
        '"Arden, Upper",x,t,40',
        "Brill,,t,",
        "",
    ]
    (tmp_path / "raw readings.csv").write_bytes(line_end.join(lines).encode())
    raw_df = csv_files.read_raw_csv(spark, str(tmp_path), multi_line).filter(
        "ingest_seq IS NOT NULL"
    )
    assert collect_sorted_rows(raw_df, "city", "ozone", "pm10") == [
        ("Arden, Upper", "40", None),
        ("Brill", None, None),
    ]


def test_csv_reader_preserves_row_order_across_splits_and_files(spark, tmp_path):
    for filename, values in (("a.csv", range(30)), ("b.csv", range(30, 900))):
        lines = "".join(f"Arden,{at(value % 2)},{value}\n" for value in values)
        (tmp_path / filename).write_text(" City,TIMESTAMP,Pm2 5\n" + lines)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 4000}):
        raw_df = csv_files.read_raw_csv(spark, str(tmp_path))
        assert [
            int(row.pm2_5) for row in raw_df.orderBy("ingest_seq").collect()
        ] == list(range(900))
        assert collect_sorted_rows(dedup_keep_last(raw_df), "pm2_5") == [
            ("898",),
            ("899",),
        ]


def test_overwrite_replaces_data_and_schema_with_bounded_storage(spark, destination):
    for n_rows in (3, 1, 2):
        destination.write_table(spark.range(n_rows), "numbers")
        assert catalog.read_table(spark, "test_output.numbers").count() == n_rows
    destination.write_table(spark.range(1).selectExpr("'new' AS shape"), "numbers")
    assert collect_sorted_rows(spark.sql("SELECT shape FROM test_output.numbers")) == [
        ("new",)
    ]
    assert len(list(Path(destination.path("tables/numbers")).iterdir())) == 2


def test_failed_write_preserves_existing_table(spark, destination):
    destination.write_table(spark.range(3), "numbers")
    with pytest.raises(Exception, match="stopped"):
        failing_df = spark.range(100).selectExpr(
            "IF(id < 99, id, raise_error('stopped')) AS id"
        )
        destination.write_table(failing_df, "numbers")
    assert spark.table("test_output.numbers").count() == 3
    spark.sql("DROP TABLE test_output.numbers")
    assert destination.read_table("numbers").count() == 3


def test_overwriting_managed_table_is_rejected(spark, destination):
    spark.range(3).write.saveAsTable(destination.table_name("someone_elses"))
    with pytest.raises(ValueError, match="owns its files"):
        destination.write_table(spark.range(1), "someone_elses")
    assert spark.table("test_output.someone_elses").count() == 3


def test_jdbc_round_trip_is_lossless(spark):
    database = Database("jdbc:derby:memory:read_back", connections=2)
    input_df = make_input_df(spark, "published_readings", EDGE_CASE_READINGS)
    for df, column_types in (
        (input_df, None),
        (input_df.dropna(subset="city"), "city VARCHAR(100)"),
    ):
        database.write_table(df, "readings", column_types)
        assert collect_sorted_rows(
            database.read_table(spark, "readings")
        ) == collect_sorted_rows(df)


def test_database_loads_session_config_and_hides_password_in_repr(spark):
    # The URL and password are dummy values.
    jdbc_conf = {
        "url": "jdbc:mysql://db.example/air?ssl=true",
        "password": "made-up",
        "connections": 3,
    }
    with settings(
        spark,
        {f"spark.airtally.jdbc.{name}": value for name, value in jdbc_conf.items()},
    ):
        database = Database.from_settings(spark)
    assert database == Database(jdbc_conf["url"], {"password": "made-up"}, 3)
    assert database.creating_url == jdbc_conf["url"] + "&createDatabaseIfNotExist=true"
    assert "made-up" not in repr(database)


def test_fetch_retries_only_transient_errors(spark):
    def fake_transport(url, timeout_seconds):
        if url == "slow":
            raise TimeoutError(f"after {timeout_seconds}")
        return int(url), f"body {url}"

    urls = ["200", "400", "429", "503", "slow"]
    requests_df = spark.createDataFrame(
        [(url, "weather", url) for url in urls], ["city", "feed", "url"]
    )
    policy = feeds.FetchPolicy(
        timeout_seconds=5, max_attempts=2, first_pause_seconds=0, tasks=2
    )
    expected = [(code, 1, int(code), None, f"body {code}") for code in urls[:4]]
    expected += [(code, 2, int(code), None, f"body {code}") for code in ("429", "503")]
    expected += [
        ("slow", attempt, None, "TimeoutError: after 5", None) for attempt in (1, 2)
    ]
    attempts_df = feeds.fetch_payloads(requests_df, fake_transport, policy)
    assert_same_rows(attempts_df.drop("city", "feed").collect(), expected)


def test_http_get_returns_error_status_and_body(monkeypatch):
    def raise_http_error(url, timeout):
        raise urllib.error.HTTPError(
            url, 400, "Bad", {}, io.BytesIO(f"Ü {timeout}".encode())
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    assert feeds.http_get("https://feed.example", 7) == (400, "Ü 7")


@pytest.mark.parametrize("broadcast_limit", [100, "10MB"])
def test_builds_request_for_every_city_and_feed(spark, broadcast_limit):
    feeds_df = make_input_df(spark, "feeds", [(f"{i:03}", "x", []) for i in range(150)])
    locations_df = make_input_df(
        spark, "locations", [(city, 1.0, 2.0, 0) for city in ("Arden", "Brill")]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        requests = collect_sorted_rows(
            feeds.feed_requests(locations_df, feeds_df), "city", "feed"
        )
    assert requests == [
        (city, f"{i:03}") for city in ("Arden", "Brill") for i in range(150)
    ]


def test_fetch_policy_loads_session_config(spark):
    with settings(
        spark,
        {
            "spark.airtally.fetch.tasks": 200,
            "spark.airtally.fetch.timeout_seconds": "2.5",
        },
    ):
        assert feeds.FetchPolicy.from_settings(spark) == feeds.FetchPolicy(
            timeout_seconds=2.5, tasks=200
        )
