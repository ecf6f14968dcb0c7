"""Test sliced scans, quantiles, spans and windows against unpartitioned Python references."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from airtally.operators import periods, spans
from airtally.operators.ranking import (
    rank_descending,
    summarize_value_counts,
    count_values,
)
from airtally.operators.series import (
    SLICE_ROWS_SETTING,
    Series,
    first_after,
    first_after_in_reverse,
    last_before,
    max_before,
    min_before,
    total_before,
)
from tests.support import assert_same_rows, at, settings


@pytest.mark.parametrize("slice_rows", [1, 7, 1000])
def test_scans_are_independent_of_slice_boundaries(spark, slice_rows):
    rng = random.Random(slice_rows)
    values_by_city = {
        "busy": [
            rng.randrange(-9, 9) if rng.random() < 0.3 else None for _ in range(120)
        ],
        "sparse": [None] * 20 + [4] + [None] * 20,
        "empty": [None] * 15,
        "single": [3],
    }
    rows, expected = [], []
    for city, series in values_by_city.items():
        for i, value in enumerate(series):
            preceding, following = (
                [v for v in part if v is not None]
                for part in (series[:i], series[i + 1 :])
            )
            extremes = (max(preceding, default=None), min(preceding, default=None))
            nearest = (
                preceding[-1] if preceding else None,
                following[0] if following else None,
            )
            rows.append((city, i, value))
            expected.append(
                (city, i, value, sum(preceding), *extremes, *nearest, nearest[1])
            )

    with settings(spark, {SLICE_ROWS_SETTING: slice_rows}):
        series = Series.of(
            spark.createDataFrame(rows, "city STRING, i INT, v INT"), order="i"
        )
    scanned = series.scan(
        total=total_before("v"),
        highest=max_before("v"),
        lowest=min_before("v"),
        earlier=last_before("v"),
        later=first_after("v"),
        later_in_reverse=first_after_in_reverse("v"),
    )
    assert series.has_cuts == (slice_rows < 1000)
    assert_same_rows(scanned.rows.collect(), expected)


def test_skewed_city_is_split_into_balanced_slices(spark):
    df = spark.range(30_000).selectExpr(
        "IF(id < 10000, 'busy', string(id DIV 100)) AS city",
        "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, 0, IF(id < 9990, id / 1e6, id)) AS timestamp",
    )
    with settings(spark, {SLICE_ROWS_SETTING: 1000}):
        slice_sizes_df = Series.of(df).sliced.groupBy("city", "_slice").count()
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 2000
    assert slice_sizes_df.filter("city <> 'busy'").count() == 200


def test_slice_boundaries_are_computed_per_hot_key(spark):
    df = spark.range(200 * 2000).selectExpr("string(id % 200) AS city", "id")
    with settings(spark, {SLICE_ROWS_SETTING: 1000}):
        slice_sizes_df = (
            Series.of(df, order="id").sliced.groupBy("city", "_slice").count()
        )
    assert (
        400 <= slice_sizes_df.count() <= 520
        and slice_sizes_df.agg(F.max("count")).first()[0] < 2000
    )


def test_quantiles_are_exact(spark, tiny_slices):
    rng = np.random.default_rng(0)
    columns = {"spread": rng.normal(size=150), "tied": rng.integers(0, 3, 150) * 1.0}
    rows = np.column_stack(list(columns.values())).tolist()
    value_counts_df = count_values(
        spark.createDataFrame(rows, list(columns)), list(columns)
    )
    summary_df = summarize_value_counts(
        value_counts_df, {"low": 0.0, "third": 1 / 3, "median": 0.5, "high": 1.0}
    )
    expected = [
        (
            name,
            150,
            x.mean(),
            x.std(ddof=1),
            x.min(),
            *np.quantile(x, [0, 1 / 3, 0.5, 1]),
            x.max(),
        )
        for name, x in columns.items()
    ]
    assert_same_rows(summary_df.collect(), expected)


def test_tied_values_share_a_rank_and_leave_a_gap(spark, tiny_slices):
    values = [float(v) for v in random.Random(1).choices(range(-20, 20), k=90)] + [
        0.0,
        -0.0,
    ]
    ranked_df = rank_descending(
        spark.createDataFrame([("k", v) for v in values], ["k", "v"]), "k", "v", "r"
    )
    assert_same_rows(
        ranked_df.collect(),
        [("k", v, 1 + sum(other > v for other in values)) for v in values],
    )


@pytest.mark.parametrize("within", [1, 3])
def test_spans_merge_across_blocks(spark, monkeypatch, within):
    monkeypatch.setattr(spans, "BLOCK_HOURS", 12)
    rng = random.Random(within)
    end = -100
    rows = []
    expected = []
    for _ in range(300):
        gap_hours = rng.choice([0.25, within, within, within + 0.25, 30])
        start = end + gap_hours
        end = start + rng.choice([0, 0, 0, 0.5, 40])
        rows.append(("Arden", at(start), at(end), 1))
        if expected and gap_hours <= within:
            expected[-1] = ("Arden", expected[-1][1], at(end), expected[-1][3] + 1)
        else:
            expected.append(rows[-1])
    schema = "city STRING, start_time TIMESTAMP_NTZ, end_time TIMESTAMP_NTZ, n INT"
    merged_df = spans.merge_spans(spark.createDataFrame(rows, schema), within, n="sum")
    assert_same_rows(merged_df.collect(), expected)


def test_hourly_windows_cross_block_boundaries(spark, monkeypatch):
    monkeypatch.setattr(periods, "BLOCK_HOURS", 4)
    hours = random.Random(2).sample(range(-30, 30), 40)
    hourly_df = spark.createDataFrame(
        [("Arden", hour) for hour in hours], "city STRING, hour INT"
    )
    counts_df = periods.add_hourly_windows(
        hourly_df,
        behind=periods.HourWindow("count(*)", -9, -1),
        ahead=periods.HourWindow("count(*)", 0, 2),
    )
    expected = [
        (
            "Arden",
            h,
            sum(h - 9 <= other < h for other in hours),
            sum(h <= other <= h + 2 for other in hours),
        )
        for h in hours
    ]
    assert_same_rows(counts_df.collect(), expected)
