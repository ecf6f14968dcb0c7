"""Rounding, range checks and interpolation of single values."""

from airtally.schema import Bounds


def round_for_comparison(value: str) -> str:
    """The value at nine decimals, so that the order of summing decides no comparison."""
    return f"round({value}, 9)"


def round_for_report(value: str) -> str:
    """The value as reports show it: settled, then at two decimals with halves away from zero."""
    return f"round({round_for_comparison(value)}, 2)"


def is_below_rounded(value: str, limit: str) -> str:
    """Whether a value is below a limit at nine decimals. Only suspects pay for the rounding."""
    return f"({value} < {limit} AND {round_for_comparison(value)} < {round_for_comparison(limit)})"


def is_out_of_range(value: str, bounds: Bounds) -> str:
    """Whether a value lies strictly outside its bounds; null for a null."""
    too_high = "" if bounds.high is None else f" OR {value} > {bounds.high}"
    return f"({value} < {bounds.low}{too_high})"


def is_out_of_range_rounded(value: str, bounds: Bounds) -> str:
    """Like ``outside``, but at nine decimals, for values that were computed and not read."""
    return f"({is_out_of_range(value, bounds)} AND {is_out_of_range(round_for_comparison(value), bounds)})"


def null_if_out_of_range(value: str, bounds: Bounds) -> str:
    """The value, or null if it lies outside its bounds."""
    return f"IF({is_out_of_range(value, bounds)}, NULL, {value})"


def clamp(value: str, bounds: Bounds) -> str:
    """The nearest value within the bounds. Unlike ``greatest`` and ``least``, it keeps nulls."""
    too_high = (
        ""
        if bounds.high is None
        else f"WHEN {value} > {bounds.high} THEN {bounds.high}"
    )
    return f"CASE WHEN {value} < {bounds.low} THEN {bounds.low} {too_high} ELSE {value} END"


def interpolate_between(x: str, x0: str, y0: str, x1: str, y1: str) -> str:
    """The value at ``x`` on the straight line through two points; null if either is missing."""
    return f"({y0} + ({y1} - {y0}) * ({x} - {x0}) / ({x1} - {x0}))"


def pack_sort_key(major: str, minor: str, digits: int) -> str:
    """One number that sorts like two whole ones, of which the second is from 0 and has so many digits.

    Unlike a struct it has a fixed width, so aggregates over it can hash and need not sort.
    """
    return f"CAST({major} * {10**digits}BD + {minor} AS DECIMAL(38, 0))"
