"""Hourly and daily averages of readings, and rolling windows over hourly data."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from airtally.functions.clock import date_of, epoch_hour, utc_to_local
from airtally.functions.sql import aggregate, derive, literal, project

BLOCK_HOURS = 2048


class HourWindow(NamedTuple):
    """An aggregate expression and its frame, from ``first`` to ``last`` hours relative to the current row."""

    figure: str
    first: int
    last: int


def convert_time_zone(readings: DataFrame, time_zone: str) -> DataFrame:
    """Convert UTC timestamps to the given time zone, so that analyses use local hours and dates."""
    return derive(readings, timestamp=utc_to_local("timestamp", literal(time_zone)))


def hourly_means(readings: DataFrame, *measures: str) -> DataFrame:
    """Average each measure by city and epoch ``hour``."""
    hour_expr = f"{epoch_hour('timestamp')} AS hour"
    return aggregate(
        readings, "city", hour_expr, **{name: f"avg({name})" for name in measures}
    )


def daily_means(readings: DataFrame, *measures: str, **aggs: str) -> DataFrame:
    """Average each measure by city and ``reading_date``, and compute any additional aggregates."""
    date_expr = f"{date_of('timestamp')} AS reading_date"
    return aggregate(
        readings,
        "city",
        date_expr,
        **{name: f"avg({name})" for name in measures},
        **aggs,
    )


def add_hourly_windows(hourly: DataFrame, /, **windows: HourWindow) -> DataFrame:
    """Add window aggregates to the output of ``hourly_means``. Missing hours never widen a window.

    Each city is partitioned into time blocks, padded with copies of the adjacent hours they need.
    """
    lookback = max(0, *(-window.first for window in windows.values()))
    lookahead = max(0, *(window.last for window in windows.values()))

    def block_expr(offset: int) -> str:
        return f"floor((hour + {offset}) / {BLOCK_HOURS})"

    padded = derive(
        hourly,
        _block=f"explode(sequence({block_expr(-lookahead)}, {block_expr(lookback)}))",
    )
    window_exprs = {
        name: f"""{agg_expr} OVER (PARTITION BY city, _block ORDER BY hour
            RANGE BETWEEN {_frame_boundary(start)} AND {_frame_boundary(end)})"""
        for name, (agg_expr, start, end) in windows.items()
    }
    return (
        project(padded, "*", **window_exprs)
        .filter(f"_block = {block_expr(0)}")
        .drop("_block")
    )


def _frame_boundary(offset: int) -> str:
    return f"{-offset} PRECEDING" if offset < 0 else f"{offset} FOLLOWING"
