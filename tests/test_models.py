"""Test the models against a dense least-squares reference and on held-out data."""

import json
from datetime import timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from airtally.functions.clock import timestamp_literal
from airtally.functions.sql import derive, literal
from airtally.models import city_levels, clusters, ozone
from airtally.plans import train
from airtally.sources.tables import Tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    make_input_df,
    reading,
    collect_sorted_rows,
)

TEST_WEEK_START_SQL = "(SELECT max(timestamp)::DATE - 6 FROM published_readings)"


def read_published_readings(data_dir: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/published_readings.parquet")


def read_report(destination, name: str) -> dict:
    return json.loads(Path(destination.path(f"reports/{name}.json")).read_text())


def fit_levels_by_dense_least_squares(readings_pdf: pd.DataFrame) -> list[tuple]:
    """Return each city's day count and mean daily PM2.5, before and after removing date effects.

    Uses the minimum weighted-norm solution, in which the date effects sum to zero over the
    city-days of each connected component.
    """
    daily_pdf = (
        readings_pdf.groupby(["city", readings_pdf.timestamp.dt.date])
        .pm2_5.mean()
        .reset_index()
    )
    city_dummies, date_dummies = (
        pd.get_dummies(daily_pdf[column]).to_numpy(float)
        for column in ("city", "timestamp")
    )
    city_pinv = np.linalg.pinv(city_dummies)
    scale = date_dummies.sum(axis=0) ** -0.5
    demeaned_dates = (date_dummies - city_dummies @ (city_pinv @ date_dummies)) * scale
    date_effects = (
        scale * np.linalg.lstsq(demeaned_dates, daily_pdf.pm2_5, rcond=1e-10)[0]
    )
    unadjusted = city_pinv @ daily_pdf.pm2_5
    adjusted = city_pinv @ (daily_pdf.pm2_5 - date_dummies @ date_effects)
    return list(
        zip(sorted(set(daily_pdf.city)), city_dummies.sum(axis=0), unadjusted, adjusted)
    )


def test_city_levels_with_sparse_overlap_and_disconnected_components(spark):
    rng = np.random.default_rng(1)
    days_by_city = {f"chain {i}": (i, i + 1) for i in range(8)}
    days_by_city |= {"apart a": (30, 31, 33), "apart b": (31, 33), "alone": (-20000,)}
    rows = [
        reading(24 * day, city, pm2_5=rng.uniform(0, 200))
        for city, days in days_by_city.items()
        for day in days
    ]
    levels_df = city_levels.compute_coverage_adjusted_pm25(
        make_input_df(spark, "published_readings", rows)
    )
    assert_same_rows(
        levels_df.collect(), fit_levels_by_dense_least_squares(pd.DataFrame(rows))
    )


def test_similar_cities_share_a_cluster(spark):
    rows = [reading(hour, "Arden", ozone=0.1) for hour in range(7)]
    rows += [reading(0, "Brill", ozone=0.1), reading(0, "Crale", ozone=0.1, pm2_5=99)]
    assignments_df, _ = clusters.cluster_cities(
        make_input_df(spark, "published_readings", rows)
    )
    assert collect_sorted_rows(assignments_df) == [
        ("Arden", 0, 7, 0),
        ("Brill", 0, 1, 0),
        ("Crale", 1, 1, 0),
    ]


@pytest.mark.parametrize(
    "backtest", [train.backtest_hourly_forecast, train.backtest_smog_days]
)
def test_forecasts_do_not_leak_future_data(spark, small_dir, destination, backtest):
    readings_df = Tables(spark, small_dir).published_readings
    holdout_start = read_published_readings(
        small_dir
    ).timestamp.max().normalize().to_pydatetime() - timedelta(days=6)
    perturbed_df = derive(
        readings_df,
        pm2_5=f"IF(timestamp >= {timestamp_literal(holdout_start)}, 900, pm2_5)",
    )

    def predict_first_day(df):
        backtest_df = backtest(df, destination)
        city_col, time_col, *_, prediction_col = backtest_df.columns
        return collect_sorted_rows(
            backtest_df.where(f"date({time_col}) = '{holdout_start.date()}'"),
            city_col,
            time_col,
            prediction_col,
        )

    expected = predict_first_day(readings_df)
    assert expected
    assert_same_rows(predict_first_day(perturbed_df), expected)


def test_outlook_covers_day_after_latest_reading_per_city(spark, data_dir, destination):
    new_city_df = make_input_df(
        spark, "published_readings", [reading(24 * 400, "Newly")]
    )
    outlook_df = train.outlook(
        Tables(spark, data_dir).published_readings.union(new_city_df), destination
    )
    next_day_sql = "SELECT city, max(timestamp)::DATE + 1 AS reading_date FROM published_readings GROUP BY city"
    assert_matches_sql(
        outlook_df.where("city <> 'Newly'").select("city", "reading_date"),
        next_day_sql,
        data_dir,
    )


def test_ozone_estimates_do_not_leak_target_city_ozone(spark, small_dir):
    readings_df = Tables(spark, small_dir).published_readings
    city_filter = f"city = {literal(read_published_readings(small_dir).city.mode()[0])}"
    perturbed_df = derive(readings_df, ozone=f"IF({city_filter}, 5000, ozone)")
    before_df, after_df = (
        ozone.estimate_ozone(df).where(city_filter).drop("ozone")
        for df in (readings_df, perturbed_df)
    )
    assert_same_rows(after_df.collect(), before_df.collect())
