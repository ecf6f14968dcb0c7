"""Gaps-and-islands merging of nearby time spans, used for episodes, spells and outages."""

from pyspark.sql import DataFrame

from airtally.functions.clock import add_hours, epoch_hour
from airtally.functions.sql import aggregate, derive

BLOCK_HOURS = 1024


def merge_spans(spans: DataFrame, within_hours: int, **combine: str) -> DataFrame:
    """Merge each city's consecutive spans when the gap between them is at most ``within_hours``.

    Spans run from ``start_time`` to ``end_time`` and must not overlap. ``combine`` maps each additional
    column to keep to its aggregate function: ``sum``, ``min`` or ``max``.

    Spans are first merged within time blocks. Only each block's first span and any span that reaches
    its end are then merged per city, so no task holds a city's entire history.
    """

    def block_expr(time_column: str, offset: int = 0) -> str:
        return (
            f"floor({epoch_hour(add_hours(time_column, str(offset)))} / {BLOCK_HOURS})"
        )

    block_spans = _merge_within(spans, block_expr("start_time"), within_hours, combine)
    is_interior = f"_span > 1 AND _group = {block_expr('end_time', within_hours)}"
    merged = _merge_within(
        block_spans, f"IF({is_interior}, start_time, NULL)", within_hours, combine
    )
    return merged.drop("_group", "_span")


def merge_overlapping(spans: DataFrame, within_hours: int, **combine: str) -> DataFrame:
    """Merge possibly overlapping results of several ``merge_spans`` calls. Assumes few spans per city."""
    return _merge_within(spans, "0", within_hours, combine).drop("_group", "_span")


def _merge_within(
    spans: DataFrame, group_expr: str, within_hours: int, combine: dict[str, str]
) -> DataFrame:
    window_spec = "PARTITION BY city, _group ORDER BY start_time"
    prev_end = f"max(end_time) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    merge_cutoff = add_hours(prev_end, str(within_hours))
    flagged = derive(
        derive(spans, _group=group_expr),
        _opens=f"IF(start_time <= {merge_cutoff}, 0, 1)",
    )
    return aggregate(
        derive(flagged, _span=f"sum(_opens) OVER ({window_spec})"),
        "city",
        "_group",
        "_span",
        start_time="min(start_time)",
        end_time="max(end_time)",
        **{name: f"{agg_func}({name})" for name, agg_func in combine.items()},
    )
