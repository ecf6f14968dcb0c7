"""Test against hand-computed results to catch bugs shared by a query and its reference SQL."""

import json
import math

import pytest

from airtally.operators.revisions import readings_as_of
from airtally.queries import cleaning, health, ingestion, quality
from airtally.schema import READING_COLUMNS
from tests.odd_tables import make_response_body
from tests.support import (
    to_raw_readings,
    assert_same_rows,
    at,
    reading,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that writes the given input tables and runs a query on them."""
    return lambda query, **tables: query(spark, write_tables(tmp_path, **tables))


def make_series(measure: str, values_by_hour: dict, city: str = "Arden") -> list[dict]:
    return [
        reading(hour, city, **{measure: value})
        for hour, value in values_by_hour.items()
    ]


def test_rain_washout(answer):
    values_by_hour = {
        0: (0, 80),
        1: (1, 70),
        1.5: (3, 70),
        2: (4, 50),
        3: (0, 20),
        4: (1, 20),
        6: (1, 20),
        7: (0, 5),
    }
    rows = [
        reading(hour, precipitation=rain, pm2_5=level)
        for hour, (rain, level) in values_by_hour.items()
    ]
    assert collect_sorted_rows(
        answer(health.rain_washout, published_readings=rows)
    ) == [
        ("Arden", at(1), 2, 6, 80, 20, 0.25),
        ("Arden", at(4), 1, 1, 20, None, None),
        ("Arden", at(6), 1, 1, None, 5, None),
    ]


def test_pollution_episodes(answer):
    overnight_run = {20: 60, 21: 70, 22: 70, 23: 70, 24: 70, 25: 70, 26: 50, 26.5: 210}
    run_with_gap = dict.fromkeys([40, 41, 42, 43, 44, 46, 47], 99)
    rows = make_series("pm2_5", overnight_run | run_with_gap)
    result_df = answer(health.pollution_episodes, published_readings=rows)
    assert collect_sorted_rows(result_df) == [("Arden", at(21), at(26), 6, 80, 130)]


def test_exceedance_days(answer):
    pm25_by_hour = {0: 61, 24: 50, 25: 72, 48: 60, 72: 90, 120: 90}
    result_df = answer(
        health.exceedance_days, published_readings=make_series("pm2_5", pm25_by_hour)
    )
    assert collect_sorted_rows(result_df.drop("city")) == [
        ("nitrogen_dioxide", 5, 0, 0),
        ("ozone", 5, 0, 0),
        ("pm10", 5, 5, 4),
        ("pm2_5", 5, 4, 2),
    ]


def test_resample_hourly(answer):
    raw_rows = to_raw_readings(
        make_series("ozone", {-1: None, 0.25: 10, 0.75: 30, 1: -999, 4: 60, 6: None})
    )
    actual = collect_sorted_rows(
        answer(cleaning.resample_hourly, raw_readings=raw_rows),
        "hour_start",
        "n_readings",
        "ozone",
    )
    counts = [1, 2, 1, 0, 0, 1, 0, 1]
    levels = [20, 20, 30, 40, 50, 60, 60, 60]
    assert actual == list(zip(map(at, range(-1, 7)), counts, levels))


def test_gap_summary(answer):
    raw_rows = to_raw_readings(
        [reading(hour) for hour in (0, 2, 3.5, 5, 8.5)] + [reading(0, "Brill")]
    )
    assert collect_sorted_rows(answer(quality.gap_summary, raw_readings=raw_rows)) == [
        ("Arden", 9, 6, 3, 3, at(6))
    ]


def test_stuck_sensor_runs(answer):
    ozone_by_hour = dict(
        zip(
            [0, 1, 2, 3, 4, 9, *range(10, 22)],
            [7] * 6 + [8] * 5 + [None] + [8] * 5 + [7],
        )
    )
    result_df = answer(
        quality.stuck_sensor_runs,
        raw_readings=to_raw_readings(make_series("ozone", ozone_by_hour)),
    )
    assert collect_sorted_rows(
        result_df.filter("measure_name IN ('ozone', 'precipitation')")
    ) == [("Arden", "ozone", at(0), at(9), 6, 7)]


def test_late_arrivals(answer):
    raw_rows = to_raw_readings(
        [
            reading(30),
            reading(0, "Brill"),
            reading(6),
            reading(30),
            reading(5.5),
            reading(40),
        ]
    )
    assert collect_sorted_rows(
        answer(quality.late_arrivals, raw_readings=raw_rows)
    ) == [
        ("Arden", 5, 2, 1, 24.5),
        ("Brill", 1, 0, 0, 0),
    ]


def test_feed_schema_drift(answer):
    original_body = json.dumps(
        {"hourly": {"time": [], "ozone": []}, "hourly_units": {"ozone": "ppb"}}
    )
    drifted_body = json.dumps({"hourly": {"time": [], "o3": []}})
    bodies = enumerate([original_body, original_body, drifted_body, "<html>"])
    responses = [(i, at(i), "Arden", "air_quality", body) for i, body in bodies] * 2
    feeds = [("air_quality", "", ["ozone"])]
    result_df = answer(
        ingestion.feed_schema_drift, feed_responses=responses, feeds=feeds
    )
    assert collect_sorted_rows(result_df.drop("feed")) == [
        ("o3", "extra", "", 1, at(2), at(2)),
        ("ozone", "expected", "ppb", 2, at(0), at(1)),
        ("ozone", "missing", "", 1, at(2), at(2)),
    ]


def test_forecast_error_by_lead(answer):
    times = ["2024-01-01T10:00", "2024-01-05T00:00"]
    responses = [
        (at(run_hour), "Arden", feed, make_response_body(feed, times, ozone=[ozone, 1]))
        for run_hour, ozone in {0.5: 30, 8: 47, 10: 99, 12: 50, 13: -999}.items()
        for feed in ("weather", "air_quality")
    ]
    responses_with_ids = [(i, *response) for i, response in enumerate(responses)]
    result_df = answer(
        ingestion.forecast_error_by_lead, feed_responses=responses_with_ids
    )
    expected = [("ozone", 2, 1, 47, 50, 3), ("ozone", 10, 1, 30, 50, 20)]
    assert collect_sorted_rows(result_df.filter("measure_name = 'ozone'")) == expected


def test_local_pollution_excess(answer):
    cities = {"Arden": (0, 60), "Brill": (10, 10), "Crale": (-20, 60), "Dorn": (100, 5)}
    result_df = answer(
        health.local_pollution_excess,
        locations=[
            (city, math.degrees(km / 6371), 0.0, 0) for city, (km, _) in cities.items()
        ],
        published_readings=[
            reading(0, city, pm2_5=level) for city, (_, level) in cities.items()
        ],
    )
    expected = [("Arden", 60, 2, (4 * 10 + 60) / 5, 3), ("Dorn", 5, 0, None, None)]
    assert_same_rows(
        result_df.drop("reading_date").filter("city IN ('Arden', 'Dorn')").collect(),
        expected,
    )


def test_air_quality_index(answer):
    rows = [
        reading(0, pm2_5=30, pm10=50),
        reading(8, pm2_5=30, pm10=50, ozone=134),
        reading(32, pm2_5=380, pm10=380),
    ]
    assert collect_sorted_rows(
        answer(health.air_quality_index, published_readings=rows).drop("city")
    ) == [
        (at(0), 50, "pm2_5", "Good"),
        (at(8), 150, "ozone", "Moderate"),
        (at(32), 500, "pm2_5", "Severe"),
    ]


def test_interpolation_error_by_gap(answer):
    raw_rows = to_raw_readings(
        make_series("ozone", {0: 0, 1: 1, 2: 4, 3: 9, 4: 16, 5: None, 6: 36})
    )
    result_df = answer(
        quality.interpolation_error_by_gap, raw_readings=raw_rows
    ).filter("measure_name = 'ozone'")
    assert_same_rows(
        result_df.collect(),
        [("ozone", 1, 3, 1, 1, 1), ("ozone", 3, 1, 10 / 3, (34 / 3) ** 0.5, 4)],
    )


def test_reading_revision_history(answer, tiny_slices):
    raw_rows = to_raw_readings(
        [reading(0, ozone=ozone) for ozone in ("0", "-0.0", "0", None, "0")]
    )
    history_df = answer(cleaning.reading_revision_history, raw_readings=raw_rows)
    assert collect_sorted_rows(history_df.drop(*READING_COLUMNS)) == [
        (1, 0, 30, 3, "", False),
        (2, 30, 40, 1, "ozone", True),
        (3, 40, None, 1, "ozone", False),
    ]
    snapshots = [
        collect_sorted_rows(readings_as_of(history_df, seq), "ozone")
        for seq in (-1, 29, 30, 99)
    ]
    assert snapshots == [[], [(0,)], [(None,)], [(0,)]]
