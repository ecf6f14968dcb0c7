"""Tests for row-level SQL expressions against hand-computed values and Python equivalents."""

import math
from datetime import datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airtally.functions import clock, numeric, statistics, text
from airtally.functions.sql import literal, quoted
from airtally.schema import Bounds

few_examples = settings(max_examples=4, deadline=None, database=None)


def evaluate_sql_expr(spark, expr: str, values: list, schema: str) -> list:
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    return [
        row[0] for row in spark.createDataFrame(rows, schema).selectExpr(expr).collect()
    ]


def test_normalise_name_trims_collapses_whitespace_and_title_cases(spark):
    cases = {
        "  new   DELHI ": "New Delhi",
        "navi-mumbai": "Navi-Mumbai",
        "ka'lo-VEK 7b": "Ka'Lo-Vek 7B",
        "\tsão  PAULO\n": "São Paulo",
        "Already Tidy": "Already Tidy",
        "  ": None,
        "": None,
        None: None,
    }
    assert evaluate_sql_expr(
        spark, text.normalise_name("s"), list(cases), "s STRING"
    ) == list(cases.values())


@few_examples
@given(st.lists(st.text("abZÉéшШßǆ東7'-$\\ \t ", max_size=10), min_size=40))
def test_normalise_name_matches_python_title_case(spark, names):
    expected = [" ".join(name.split()).title() or None for name in names]
    assert (
        evaluate_sql_expr(spark, text.normalise_name("s"), names, "s STRING")
        == expected
    )


def test_parse_number_accepts_only_finite_decimals(spark):
    valid_cases = {
        " 1.5 ": 1.5,
        "+.5": 0.5,
        "7.": 7.0,
        "-1.2500E+01": -12.5,
        "1e308": 1e308,
    }
    invalid_inputs = [
        "",
        " ",
        "abc",
        "NaN",
        "inf",
        "1d",
        "0x1p3",
        "1_0",
        "12,5",
        "1e999",
        "\t1",
        "１２",
        "1 2",
        None,
    ]
    parsed = evaluate_sql_expr(
        spark, text.parse_number("s"), [*valid_cases, *invalid_inputs], "s STRING"
    )
    assert parsed == [*valid_cases.values(), *[None] * len(invalid_inputs)]


def test_parse_timestamp_accepts_only_valid_naive_datetimes(spark):
    valid_inputs = [
        "2024-02-29T05:00",
        "2024-03-10 02:30:01",
        "1999-12-31T23:59:59.000001",
    ]
    invalid_inputs = [
        "2023-02-29T05:00",
        "2024",
        "2024-01-01",
        "2024-01-01T05:00Z",
        "2024-1-1 5:00",
        "now",
    ]
    parsed = evaluate_sql_expr(
        spark, text.parse_timestamp("s"), valid_inputs + invalid_inputs, "s STRING"
    )
    assert parsed == [
        *map(datetime.fromisoformat, valid_inputs),
        *[None] * len(invalid_inputs),
    ]


@few_examples
@given(st.lists(st.floats(-1e12, 1e12, allow_subnormal=False), min_size=40))
def test_format_plain_decimal_uses_shortest_positional_notation(spark, numbers):
    numbers += [64.2, -12.0, 0.0004, 0.0, 100.0, 1e7, 1e-7, 0.1 + 0.2, 2e23]
    expected = [np.format_float_positional(number, trim="0") for number in numbers]
    assert (
        evaluate_sql_expr(spark, text.format_plain_decimal("x"), numbers, "x DOUBLE")
        == expected
    )


def test_round_for_report_ignores_float_error_and_rounds_half_away_from_zero(spark):
    values = [1.005, -1.005, 2.67499999999, 2.6749999, 1e300]
    rounded = evaluate_sql_expr(
        spark, numeric.round_for_report("x"), values, "x DOUBLE"
    )
    assert rounded == [1.01, -1.01, 2.68, 2.67, 1e300]


def test_clamp_preserves_nulls(spark):
    clamped = evaluate_sql_expr(
        spark,
        numeric.clamp("x", Bounds(-10, 55)),
        [-11.0, 55.0, 56.0, None],
        "x DOUBLE",
    )
    assert clamped == [-10, 55, 55, None]


def test_epoch_hours_ignore_daylight_saving_and_work_before_1970(spark):
    timestamps = [datetime(2024, 3, 10, 2, 30), datetime(1969, 12, 31, 23, 59, 59)]
    hours = evaluate_sql_expr(
        spark, clock.hour_start(clock.epoch_hour("t")), timestamps, "t TIMESTAMP_NTZ"
    )
    assert hours == [datetime(2024, 3, 10, 2), datetime(1969, 12, 31, 23)]


def test_student_t_upper_tail_matches_closed_forms(spark):
    t_values = [-30.0, -1.0, -1e-8, 0.0, 0.5, 2.0, 400.0]
    cases = [(t, dof) for dof in (1.0, 2.0) for t in t_values]
    expected = [0.5 - math.atan(t) / math.pi for t in t_values]
    expected += [0.5 - t / (2 * math.sqrt(2 + t * t)) for t in t_values]
    tail_probabilities = evaluate_sql_expr(
        spark, statistics.student_t_upper_tail("t", "n"), cases, "t DOUBLE, n DOUBLE"
    )
    assert tail_probabilities == pytest.approx(expected, abs=1e-12)


def test_sql_literals_and_quoted_identifiers_round_trip(spark):
    special_chars = "it's a \\n `name`"
    row = (
        spark.range(1)
        .selectExpr(
            f"{literal(special_chars)} AS {quoted(special_chars)}", literal(1e-320)
        )
        .first()
    )
    assert row.asDict()[special_chars] == special_chars and row[1] == 1e-320
