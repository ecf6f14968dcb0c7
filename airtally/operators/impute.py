"""Imputation of missing measures by per-city interpolation, falling back to the global median."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from airtally.functions.numeric import interpolate_between
from airtally.functions.sql import count_true, derive, literal, split_generated_code
from airtally.operators.lineage import checkpoint_with_metrics
from airtally.operators.ranking import compute_medians, count_values
from airtally.operators.series import (
    POSITION,
    Series,
    first_after_in_reverse,
    last_before,
)
from airtally.schema import MEASURES

NULL_MEASURE_COUNT = count_true(f"{measure} IS NULL" for measure in MEASURES)

# One bit per measure, set when the value is non-null.
NON_NULL_BITMASK = " + ".join(
    f"IF({name} IS NULL, 0, {1 << bit})" for bit, name in enumerate(MEASURES)
)


def interpolate_along(
    series: Series, axis: str, columns: Sequence[str] = MEASURES
) -> Series:
    """Linearly interpolate nulls between the nearest non-null values along the ``axis`` column.

    Leading and trailing nulls take the nearest value. A column that is entirely null for a key stays null.
    """
    scans, fill_exprs = {}, {}
    for name in columns:
        non_null_x = f"IF({name} IS NULL, NULL, _x)"
        x0, y0, x1, y1 = (f"_{name}_{suffix}" for suffix in ("x0", "y0", "x1", "y1"))
        scans |= {x0: last_before(non_null_x), y0: last_before(name)}
        scans |= {
            x1: first_after_in_reverse(non_null_x),
            y1: first_after_in_reverse(name),
        }
        fill_exprs[name] = (
            f"coalesce({name}, {interpolate_between('_x', x0, y0, x1, y1)}, {y0}, {y1})"
        )
    scanned = series.derive(_x=f"double({axis})").scan(**scans)
    if series.has_cuts:
        scanned = scanned.transform(split_generated_code)
    return scanned.derive(**fill_exprs).drop("_x", *scans)


def interpolate_linear(series: Series, columns: Sequence[str] = MEASURES) -> Series:
    """Interpolate by row position, not by time: values 0, null, 40 at hours 0, 1, 4 become 0, 20, 40."""
    numbered = series.scan(_position=POSITION)
    return interpolate_along(numbered, "_position", columns).drop("_position")


def fill_global_median(
    frame: DataFrame, columns: Sequence[str] = MEASURES
) -> DataFrame:
    """Fill nulls with the column's exact median. Medians are only computed for columns with nulls."""
    df, null_counts = checkpoint_with_metrics(
        frame, **{c: f"count_if({c} IS NULL)" for c in columns}
    )
    cols_with_nulls = [name for name in columns if null_counts[name]]
    return (
        fill_nulls(df, compute_medians(count_values(df, cols_with_nulls)))
        if cols_with_nulls
        else df
    )


def fill_nulls(frame: DataFrame, values: Mapping[str, float | None]) -> DataFrame:
    """Fill nulls using a mapping from column name to fill value."""
    return derive(
        frame, **{c: f"coalesce({c}, {literal(value)})" for c, value in values.items()}
    )


def impute_missing(series: Series) -> Series:
    """Interpolate nulls with a global median fallback, adding ``n_interpolated`` and ``n_median`` counts."""
    interpolated = interpolate_linear(series.derive(_missing=NULL_MEASURE_COUNT))
    imputed = interpolated.derive(_unfilled=NULL_MEASURE_COUNT).transform(
        fill_global_median
    )
    with_counts = imputed.derive(
        n_interpolated="_missing - _unfilled",
        n_median=f"_unfilled - {NULL_MEASURE_COUNT}",
    )
    return with_counts.drop("_missing", "_unfilled")
