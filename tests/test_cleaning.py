"""Tests for the cleaning rules, using inputs small enough to verify by hand."""

import pytest

from airtally.operators import standardize
from airtally.operators.cleaning import CleaningPipeline
from airtally.operators.validation import CheckFailed, require_publishable
from airtally.schema import PHYSICAL_RANGES, Bounds
from airtally.sources.starter import CITY_ALIASES
from airtally.sources.tables import Tables
from tests.support import (
    to_raw_readings,
    assert_same_rows,
    make_input_df,
    collect_in_time_order,
    reading,
    collect_sorted_rows,
)


def make_cleaning(spark, readings: list[dict], **options) -> CleaningPipeline:
    raw_df = make_input_df(spark, "raw_readings", to_raw_readings(readings))
    return CleaningPipeline(
        raw_df, make_input_df(spark, "city_aliases", list(CITY_ALIASES)), **options
    )


def make_ozone_series(
    city: str, ozone_by_hour: dict[float, float | None]
) -> list[dict]:
    return [reading(hour, city, ozone=value) for hour, value in ozone_by_hour.items()]


def test_stale_duplicate_does_not_overwrite_revision(spark):
    ozone_by_spelling = {"Mumbai": 10, " BOMBAY": 20, "mumbai": "1.00e1"}
    pipeline = make_cleaning(
        spark,
        [reading(0, city, ozone=value) for city, value in ozone_by_spelling.items()],
    )
    assert collect_sorted_rows(pipeline.deduped.rows, "city", "ozone") == [
        ("Mumbai", 20)
    ]


def test_deduplication_keeps_latest_value_even_if_null(spark):
    pipeline = make_cleaning(spark, [reading(0, ozone=10), reading(0, ozone=None)])
    assert collect_sorted_rows(pipeline.deduped.rows, "ozone") == [(None,)]


INTERPOLATION_CASES = {
    "Ends": (
        dict(enumerate([None, 10, None, None, 40, None])),
        [10, 10, 20, 30, 40, 40],
    ),
    "By Position": ({0: 0, 1: None, 4: 40}, [0, 20, 80 / 3, 100 / 3, 40]),
    "Off Grid": ({0: 0, 0.5: 10, 2: 40}, [0, 10, 25, 40]),
    "Half Hours": ({0.5: 0, 3: 30}, [0, 10, 20, 30]),
    "Repaired First": ({0: -30, 2: 30}, [0, 15, 30]),
    "Filled First": ({0: -30, 1: None, 2: 30}, [0, 0, 30]),
    "Single": ({0: 7}, [7]),
}


def test_interpolation_repair_and_gap_filling_run_in_order(spark, tiny_slices):
    rows = [
        row
        for city, (values, _) in INTERPOLATION_CASES.items()
        for row in make_ozone_series(city, values)
    ]
    clean_rows = collect_sorted_rows(
        make_cleaning(spark, rows).clean, "city", "timestamp", "ozone"
    )
    for city, (_, expected) in INTERPOLATION_CASES.items():
        assert [row[2] for row in clean_rows if row[0] == city] == pytest.approx(
            expected
        ), city


def test_imputation_median_is_computed_after_interpolation(spark):
    rows = make_ozone_series("Arden", {0: 1, 1: None, 2: 3, 3: 10}) + make_ozone_series(
        "Brill", {0: None}
    )
    assert collect_in_time_order(make_cleaning(spark, rows).imputed, "ozone") == [
        1,
        2,
        3,
        10,
        2.5,
    ]


def test_repairs_and_report_counts_include_interpolated_values(spark):
    pipeline = make_cleaning(
        spark,
        [
            reading(0, relative_humidity_2m=80, pm2_5=50, pm10=30),
            reading(1, relative_humidity_2m=None, pm2_5=-5, pm10=-9),
            reading(2, relative_humidity_2m=140, temperature_2m=-30),
        ],
        ranges=PHYSICAL_RANGES | {"temperature_2m": Bounds(-60, 55)},
    )
    assert collect_sorted_rows(
        pipeline.clean, "relative_humidity_2m", "pm2_5", "pm10", "temperature_2m"
    ) == [
        (80, 50, 50, 20),
        (100, 0, 0, 20),
        (100, 10, 500, -30),
    ]
    assert collect_sorted_rows(pipeline.report().filter("n > 0")) == [
        ("clamped", "pm10", 1),
        ("clamped", "pm2_5", 1),
        ("clamped", "relative_humidity_2m", 2),
        ("clean", "all", 3),
        ("interpolated", "relative_humidity_2m", 1),
        ("loaded", "all", 3),
        ("pm10_raised", "all", 1),
    ]


def test_year_long_gap_is_filled_but_can_fail_optional_gap_check(spark):
    pipeline = make_cleaning(spark, [reading(-8760), reading(0), reading(2)])
    assert pipeline.clean.count() == 8763
    pipeline.require_short_gaps(8759)
    with pytest.raises(CheckFailed, match=r"short_gaps \(1\)"):
        pipeline.require_short_gaps(72)


def test_cleaning_is_idempotent(spark, odd_dir):
    tables = Tables(spark, odd_dir)
    cleaned_df = CleaningPipeline(tables.raw_readings, tables.city_aliases).clean
    recleaned_df = CleaningPipeline(
        cleaned_df.selectExpr("0 AS ingest_seq", "*"), tables.city_aliases.limit(0)
    ).clean
    assert_same_rows(recleaned_df.collect(), cleaned_df.collect())


def test_column_names_are_normalized_without_collapsing_spaces(spark):
    raw_df = spark.createDataFrame([(1, 2, 3)], [" PM2_5 ", "Wind Speed 10m", "a  b"])
    assert standardize.normalize_columns(raw_df).columns == [
        "pm2_5",
        "wind_speed_10m",
        "a__b",
    ]
    with pytest.raises(ValueError, match="pm10"):
        standardize.normalize_columns(raw_df.toDF("pm10", " PM10", "x"))


def test_standardization_preserves_unknown_columns(spark):
    raw_df = make_input_df(
        spark, "raw_readings", to_raw_readings([reading(0)])
    ).selectExpr("*", "1 AS `note (x.y)`")
    typed_df = standardize.standardize_readings(
        raw_df, make_input_df(spark, "city_aliases", [])
    )
    assert typed_df.columns == raw_df.columns


@pytest.mark.parametrize(
    ("rows", "failures"),
    [
        ([reading(0, ozone=None, pm10=None)], {"no_nulls": 2}),
        ([reading(0), reading(0), reading(0, ozone=1.0)], {"unique_key": 2}),
        ([], {"not_empty": 1}),
    ],
)
def test_validation_error_reports_failed_check(spark, rows, failures):
    with pytest.raises(CheckFailed, match=next(iter(failures))) as exc_info:
        require_publishable(make_input_df(spark, "published_readings", rows))
    assert exc_info.value.failures == failures


def test_validation_requires_exact_columns_in_order(spark):
    valid_df = make_input_df(spark, "published_readings", [reading(0), reading(1)])
    assert require_publishable(valid_df) == 2
    for invalid_df in (
        valid_df.drop("ozone"),
        valid_df.drop("city"),
        valid_df.select(valid_df.columns[::-1]),
    ):
        with pytest.raises(CheckFailed, match="columns"):
            require_publishable(invalid_df)
