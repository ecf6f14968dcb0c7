"""Gap detection and gap filling for each city's hourly time series.

A city's grid runs in hourly steps from its first timestamp to its last, and need not align with clock
hours. Gaps are detected from consecutive rows, which avoids materialising the grid for an anti join.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from airtally.functions.clock import (
    MICROS_PER_HOUR,
    add_hours,
    from_epoch_micros,
    epoch_micros,
    epoch_hour,
    hour_start,
    floor_hours_between,
)
from airtally.functions.numeric import interpolate_between
from airtally.functions.sql import aggregate, derive, project
from airtally.operators.impute import interpolate_along
from airtally.operators.lineage import checkpoint
from airtally.operators.ranges import nullify_out_of_range
from airtally.operators.series import Scan, Series, first_after, max_before, min_before
from airtally.schema import KEY, MEASURES, READING_COLUMNS

CHUNK_HOURS = 4096
GAP_MARKER_COLUMNS = ("n_missing", "after_gap", "gap_start")


def distinct_timestamps(readings: DataFrame) -> Series:
    """Return each city's distinct timestamps."""
    return Series.of(readings.selectExpr(*KEY).distinct())


def annotate_gaps(series: Series, /, **extra_scans: Scan) -> Series:
    """Annotate each row with the gaps in the hourly grid before and after it.

    Adds ``n_missing`` (the number of grid timestamps missing before the next row), ``gap_start``
    (the first of them) and ``after_gap`` (whether any are missing since the previous row).
    ``extra_scans`` are evaluated in the same pass.
    """
    scans = {
        "_first": min_before("_at"),
        "_previous": max_before("_at"),
        "_next": first_after("_at"),
    }

    def grid_index_expr(micros: str) -> str:
        return f"(({micros} - coalesce(_first, _at)) DIV {MICROS_PER_HOUR})"

    next_grid_micros = (
        f"coalesce(_first, _at) + ({grid_index_expr('_at')} + 1) * {MICROS_PER_HOUR}"
    )
    scanned = series.derive(_at=epoch_micros("timestamp")).scan(**scans, **extra_scans)
    annotated = scanned.derive(
        n_missing=f"coalesce({grid_index_expr('_next - 1')} - {grid_index_expr('_at')}, 0)",
        after_gap=f"coalesce({grid_index_expr('_at - 1')} > {grid_index_expr('_previous')}, false)",
    )
    return annotated.derive(
        gap_start=f"IF(n_missing > 0, {from_epoch_micros(next_grid_micros)}, NULL)"
    ).drop("_at", *scans)


def find_gaps(series: Series) -> DataFrame:
    """Return the grid timestamps missing from each city's series."""
    gaps_df = annotate_gaps(series).rows.filter("n_missing > 0")
    return _explode_hours(gaps_df, "gap_start", "n_missing").selectExpr(*KEY)


def hourly_grid(readings: DataFrame) -> DataFrame:
    """Return each city's full hourly grid, including timestamps with no reading."""
    return _explode_hours(grid_extents(readings), "first_time", "n_hours").selectExpr(
        *KEY
    )


def grid_extents(readings: DataFrame) -> DataFrame:
    """Return the start (``first_time``) and length (``n_hours``) of each city's grid."""
    n_hours = f"{floor_hours_between('min(timestamp)', 'max(timestamp)')} + 1"
    return aggregate(readings, "city", first_time="min(timestamp)", n_hours=n_hours)


def fill_gaps(
    annotated_df: DataFrame,
    keep: Sequence[str] = (),
    arrange: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Insert rows for missing grid timestamps, linearly interpolating measures across each gap.

    Expects imputed rows from ``annotate_gaps``. Only the two rows bounding each gap are shuffled, so the
    window holds at most two rows per hour, regardless of reporting frequency. The ``keep`` columns are
    forward-filled from the row before the gap. ``arrange`` repartitions the inserted rows.
    """
    lead_exprs = {
        f"next_{m}": f"lead({m}) OVER (PARTITION BY city ORDER BY timestamp)"
        for m in MEASURES
    }
    gaps_df = project(
        annotated_df.filter("n_missing > 0 OR after_gap"), "*", **lead_exprs
    ).filter("n_missing > 0")
    fill_exprs = {
        m: interpolate_between("_copy + 1", "0", m, "n_missing + 1", f"next_{m}")
        for m in MEASURES
    }
    inserted_df = project(
        _explode_hours(gaps_df, "gap_start", "n_missing"), *KEY, *keep, **fill_exprs
    )
    return annotated_df.selectExpr(*READING_COLUMNS, *keep).unionByName(
        arrange(inserted_df) if arrange else inserted_df
    )


def resample_hourly(readings: DataFrame) -> DataFrame:
    """Average each city's readings per clock hour, filling empty hours by time-based interpolation.

    Out-of-range values are ignored. ``n_readings`` is the number of input rows in each hour.
    """
    hourly_df = aggregate(
        nullify_out_of_range(readings),
        "city",
        f"{epoch_hour('timestamp')} AS hour",
        n_readings="count(*)",
        **{name: f"avg({name})" for name in MEASURES},
    )
    annotated = annotate_gaps(
        Series.of(derive(hourly_df, timestamp=hour_start("hour")))
    )
    filled_df = fill_gaps(
        checkpoint(interpolate_along(annotated, "hour").rows),
        keep=["hour", "n_readings"],
    )
    n_readings = f"IF({epoch_hour('timestamp')} = hour, n_readings, 0) AS n_readings"
    return filled_df.selectExpr(
        "city", "timestamp AS hour_start", n_readings, *MEASURES
    )


def _explode_hours(
    intervals_df: DataFrame, start_col: str, n_hours_col: str
) -> DataFrame:
    """Explode each interval into one row per hour, with the hour offset in ``_copy``.

    A mistyped year can produce a very long interval, so intervals are chunked and repartitioned to avoid skew.
    """
    chunks_df = derive(
        intervals_df, _chunk=f"explode(sequence(0L, {n_hours_col} - 1, {CHUNK_HOURS}))"
    )
    offsets_expr = (
        f"explode(sequence(_chunk, least({n_hours_col}, _chunk + {CHUNK_HOURS}) - 1))"
    )
    exploded_df = derive(
        chunks_df.repartition("city", start_col, "_chunk"), _copy=offsets_expr
    )
    return derive(exploded_df, timestamp=add_hours(start_col, "_copy"))
