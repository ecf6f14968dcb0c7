"""Range checks and repairs for physically impossible values. All rows and nulls are preserved."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from airtally.functions.numeric import (
    clamp,
    is_below_rounded,
    is_out_of_range_rounded,
    is_out_of_range,
    null_if_out_of_range,
)
from airtally.functions.sql import count_true, derive
from airtally.schema import PHYSICAL_RANGES, Bounds

PARTICLE_CHECK = "pm10_below_pm2_5"
NON_NEGATIVE = tuple(
    name for name, bounds in PHYSICAL_RANGES.items() if bounds == Bounds(0)
)


def clip_ranges(
    df: DataFrame, ranges: Mapping[str, Bounds] = PHYSICAL_RANGES
) -> DataFrame:
    """Clamp each column in ``ranges`` to its bounds."""
    return derive(df, **{name: clamp(name, bounds) for name, bounds in ranges.items()})


def floor_nonnegative(
    df: DataFrame, columns: Sequence[str] = NON_NEGATIVE
) -> DataFrame:
    """Clamp negative values to zero."""
    return clip_ranges(df, dict.fromkeys(columns, Bounds(0)))


def enforce_at_least(
    df: DataFrame, column: str = "pm10", min_column: str = "pm2_5"
) -> DataFrame:
    """Clamp ``column`` to at least ``min_column``. PM10 includes PM2.5, so it cannot be lower."""
    return derive(
        df, **{column: f"IF({column} < {min_column}, {min_column}, {column})"}
    )


def repair_ranges(
    readings: DataFrame, ranges: Mapping[str, Bounds] = PHYSICAL_RANGES
) -> DataFrame:
    """Clamp every measure to its range, then enforce PM10 >= PM2.5."""
    return enforce_at_least(clip_ranges(readings, ranges))


def repair_and_count(
    readings: DataFrame, ranges: Mapping[str, Bounds] = PHYSICAL_RANGES
) -> DataFrame:
    """Repair values like ``repair_ranges``, adding the ``n_clamped`` and ``pm10_raised`` audit columns."""
    clamped = clip_ranges(
        derive(readings, n_clamped=count_out_of_range(ranges)), ranges
    )
    return enforce_at_least(
        derive(clamped, pm10_raised="coalesce(pm10 < pm2_5, false)")
    )


def nullify_out_of_range(
    readings: DataFrame, ranges: Mapping[str, Bounds] = PHYSICAL_RANGES
) -> DataFrame:
    """Replace out-of-range values with null, so that sentinel values are excluded from averages."""
    return derive(
        readings,
        **{name: null_if_out_of_range(name, bounds) for name, bounds in ranges.items()},
    )


def count_out_of_range(ranges: Mapping[str, Bounds] = PHYSICAL_RANGES) -> str:
    """Build a SQL expression that counts the out-of-range values in a row."""
    return count_true(is_out_of_range(name, bounds) for name, bounds in ranges.items())


def range_violation_exprs(
    ranges: Mapping[str, Bounds] = PHYSICAL_RANGES,
) -> dict[str, str]:
    """Map check names to SQL predicates for rows ``repair_ranges`` would change beyond rounding error."""
    checks = {
        name: is_out_of_range_rounded(name, bounds) for name, bounds in ranges.items()
    }
    pm10, pm25 = (clamp(name, ranges[name]) for name in ("pm10", "pm2_5"))
    return checks | {PARTICLE_CHECK: is_below_rounded(pm10, pm25)}
