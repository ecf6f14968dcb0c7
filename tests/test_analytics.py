"""Tests for analytics boundary conditions, ties, row order and approximation error bounds."""

import math

import numpy as np
import pandas as pd
import pytest

from airtally.analytics import exposure
from airtally.queries import analyses, cleaning, common_sql, health, quality, steps_sql
from airtally.schema import MEASURES
from tests.support import (
    assert_same_rows,
    at,
    connect_duckdb,
    make_input_df,
    reading,
    collect_sorted_rows,
)


def make_published_df(spark, rows):
    return make_input_df(spark, "published_readings", rows)


@pytest.fixture(params=["data_dir", "odd_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("query", "order"),
    [
        (analyses.avg_pm25_by_city, lambda row: -row.avg_pm25),
        (analyses.weekday_vs_weekend, lambda row: (row.city, row.day_type)),
        (analyses.day_vs_night, lambda row: (row.city, -row.avg_pm25)),
        (analyses.rush_hour_profile, lambda row: (row.city, row.time_period)),
        (analyses.volatility_ranking, lambda row: -row.pm10_volatility),
        (analyses.rainy_hours, lambda row: -row.total_rainy_hours),
        (analyses.rain_intensity, lambda row: -row.heavy_rain_hours),
        (analyses.worst_day, lambda row: -row.daily_pm25),
        (cleaning.city_spellings, lambda row: row.city),
    ],
)
def test_rankings_are_sorted(spark, data_dir, query, order):
    rows = query(spark, data_dir).collect()
    assert rows == sorted(rows, key=order)


def test_spike_detection_requires_twelve_baseline_hours(spark):
    rows = [
        reading(hour, "Arden", pm2_5=99 if hour == 12 else 0.1) for hour in range(13)
    ]
    rows += [
        reading(hour, "Brill", pm2_5=99 if hour == 11 else 0.1) for hour in range(40)
    ]
    spikes_df = exposure.detect_pollution_spikes(make_published_df(spark, rows))
    assert collect_sorted_rows(spikes_df, "city", "pollutant", "hour_start") == [
        ("Arden", "pm2_5", at(12))
    ]


def student_tail_by_integration(t: float, dof: float) -> float:
    angles = np.linspace(0, math.atan(t / math.sqrt(dof)), 200_001)
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(
        math.pi
    )
    return 0.5 - scale * float(np.trapezoid(np.cos(angles) ** (dof - 1), angles))


def test_weekday_effect_matches_reference_welch_test(spark, any_dir):
    daily_means = connect_duckdb(any_dir).sql(f"FROM {common_sql.DAILY_MEANS}").df()
    expected = []
    for city, city_days in daily_means.groupby("city"):
        is_weekend = city_days.reading_date.dt.weekday >= 5
        groups = [city_days.pm2_5[~is_weekend], city_days.pm2_5[is_weekend]]
        means = [group.mean() if len(group) else None for group in groups]
        squared_std_errors = [group.var() / max(len(group), 1) for group in groups]
        t = p = None
        if math.sqrt(sum(squared_std_errors)) >= 1e-4:
            t = (means[0] - means[1]) / math.sqrt(sum(squared_std_errors))
            dof = sum(squared_std_errors) ** 2 / sum(
                v**2 / (len(g) - 1) for v, g in zip(squared_std_errors, groups)
            )
            p = student_tail_by_integration(t, dof)
        expected.append((city, *map(len, groups), *means, t, p))
    assert_same_rows(health.weekday_effect_test(spark, any_dir).collect(), expected)


def assert_is_quantile(
    estimate: float, values: pd.Series, probability: float, rank_tolerance: float
) -> None:
    assert (values < estimate).mean() <= probability + rank_tolerance
    assert (values <= estimate).mean() >= probability - rank_tolerance


def test_approx_profile_is_within_error_bounds(spark, any_dir):
    parsed_numbers = connect_duckdb(any_dir).sql(steps_sql.PARSED_NUMBERS).df()
    rows = quality.approx_raw_profile(spark, any_dir).collect()
    assert sorted(row.measure_name for row in rows) == sorted(MEASURES)
    for row in rows:
        values = parsed_numbers[row.measure_name].dropna()
        assert row.n_numbers == len(values)
        assert row.n_distinct == pytest.approx(values.nunique(), rel=0.05, abs=2)
        for estimate, probability in ((row.p25, 0.25), (row.p50, 0.5), (row.p75, 0.75)):
            assert_is_quantile(estimate, values, probability, 0.001)


def test_approx_percentiles_are_within_error_bounds(spark, any_dir):
    period_expr = "unnest([strftime(timestamp, '%Y-%m'), 'all']) AS period"
    pollutant_values = (
        connect_duckdb(any_dir)
        .sql(f"SELECT *, {period_expr} FROM {common_sql.POLLUTANT_VALUES}")
        .df()
    )
    groups = dict(iter(pollutant_values.groupby(["city", "pollutant", "period"]).value))
    rows = health.approx_pollutant_percentiles(spark, any_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(groups)
    for row in rows:
        assert row.n == len(groups[row[:3]]) and row.p50 <= row.p95 <= row.p98
        for estimate, probability in ((row.p50, 0.5), (row.p95, 0.95), (row.p98, 0.98)):
            assert_is_quantile(estimate, groups[row[:3]], probability, 0.005)


def test_approx_coverage_is_within_error_bounds(spark, any_dir):
    exact = connect_duckdb(any_dir).sql(f"""
        SELECT grain, date_trunc(grain, timestamp)::DATE, count(*), count(DISTINCT city),
            count(DISTINCT (city, date_trunc('hour', timestamp)))
        FROM (SELECT *, unnest(['day', 'month']) AS grain FROM {common_sql.VALID_ROWS})
        GROUP BY ALL ORDER BY ALL""")
    estimated = collect_sorted_rows(quality.approx_reporting_coverage(spark, any_dir))
    for actual, expected in zip(estimated, exact.fetchall(), strict=True):
        assert actual[:3] == expected[:3] and actual[3:] == pytest.approx(
            expected[3:], rel=0.05, abs=2
        )
