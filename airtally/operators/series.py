"""Skew-tolerant window functions over ordered series of any length.

A window partitioned by city puts all of a city's rows in one task. ``Series`` range-partitions skewed
keys into slices of similar size, evaluates the window within each slice, and merges in the other
slices through a summary table with one row per slice. Results do not depend on the slice boundaries.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from airtally.functions.sql import aggregate, derive, derive_once, project
from airtally.operators.lineage import Measured, checkpoint_with_count
from airtally.operators.lookup import join_lookup
from airtally.session import shuffle_partitions

SLICE_ROWS_SETTING = "spark.airtally.sliceRows"
MIN_SLICE_ROWS = 50_000
MAX_SLICE_ROWS = 5_000_000
SAMPLES_PER_SLICE = 25

_SLICE = "_slice"
_BOUNDARY_BYTES = 8
_UNSLICED = -1
_NEAREST = "IF({own} IS NULL, {other}, {own})"


@dataclass(frozen=True)
class Scan:
    """A window calculation over a series, defined by SQL templates.

    ``window`` is evaluated over rows or slice summaries, ``summary`` aggregates a slice to one value,
    and ``merge`` combines the result from the row's own slice with the result from the other slices.
    """

    value: str
    window: str
    summary: str
    merge: str


def total_before(value: str) -> Scan:
    """Build a scan for the sum over all preceding rows, which is 0 for the first row."""
    window = "coalesce(sum({value}) OVER ({earlier}), 0)"
    return Scan(value, window, "sum({value})", "{own} + coalesce({other}, 0)")


def total_overall(value: str) -> Scan:
    """Build a scan for the sum over all rows with the same key."""
    return Scan(
        value, "sum({value}) OVER ({all})", "sum({value})", "coalesce({other}, {own})"
    )


def max_before(value: str) -> Scan:
    """Build a scan for the maximum over all preceding rows."""
    return Scan(
        value,
        "max({value}) OVER ({earlier})",
        "max({value})",
        "greatest({own}, {other})",
    )


def min_before(value: str) -> Scan:
    """Build a scan for the minimum over all preceding rows."""
    return Scan(
        value, "min({value}) OVER ({earlier})", "min({value})", "least({own}, {other})"
    )


def last_before(value: str) -> Scan:
    """Build a scan for the previous non-null value."""
    summary = "max_by({value}, IF({value} IS NULL, NULL, {order}))"
    return Scan(value, "last({value}, true) OVER ({earlier})", summary, _NEAREST)


def first_after(value: str) -> Scan:
    """Build a scan for the next non-null value. Avoids an UNBOUNDED FOLLOWING frame, which is quadratic."""
    summary = "min_by({value}, IF({value} IS NULL, NULL, {order}))"
    return Scan(value, "lead({value}) IGNORE NULLS OVER ({rows})", summary, _NEAREST)


def first_after_in_reverse(value: str) -> Scan:
    """Like ``first_after``, but many values share one reverse sort and pass instead of a pass per ``lead``."""
    return replace(first_after(value), window="last({value}, true) OVER ({later})")


POSITION = total_before("1")


@dataclass(frozen=True)
class Series:
    """Rows ordered within each key. Keys must be non-null, and scans require distinct ``order`` values."""

    sliced: DataFrame
    key: str
    order: str
    has_cuts: bool

    @classmethod
    def of(cls, df: DataFrame, key: str = "city", order: str = "timestamp") -> "Series":
        """Checkpoint ``df`` and build a series, slicing any keys that are too large for one task."""
        return cls.of_saved(*checkpoint_with_count(df), key, order)

    @classmethod
    def of_saved(
        cls, df: DataFrame, n_rows: int, key: str = "city", order: str = "timestamp"
    ) -> "Series":
        """Build a series without checkpointing, from about ``n_rows`` rows that are cheap to re-read."""
        slice_size = _get_rows_per_slice(df, n_rows)
        if (
            n_rows <= slice_size
            or not (
                boundaries := _compute_slice_boundaries(df, slice_size, key, order)
            ).n_rows
        ):
            return cls(
                derive(df, **{_SLICE: str(_UNSLICED)}), key, order, has_cuts=False
            )
        # Binary search for the number of the key's boundaries at or before each row. The result goes
        # through a generator, or the optimizer would inline every step into any filter on the slice.
        indexed = derive(
            join_lookup(df, boundaries, key, spread_by=order), _reached="0"
        )
        for bit in reversed(
            range((boundaries.n_bytes // _BOUNDARY_BYTES).bit_length())
        ):
            reaches_boundary = f"get(_cuts, _reached + {2**bit - 1}) <= {order}"
            indexed = derive(
                indexed, _reached=f"_reached + IF({reaches_boundary}, {2**bit}, 0)"
            )
        sliced = derive_once(
            indexed, _SLICE, f"IF(_cuts IS NULL, {_UNSLICED}, _reached)"
        )
        return cls(sliced.select(*df.columns, _SLICE), key, order, has_cuts=True)

    @property
    def rows(self) -> DataFrame:
        """The underlying DataFrame, without the slice column."""
        return self.sliced.drop(_SLICE)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Series":
        """Apply ``func``, which must preserve the key, the order and any columns it does not recognize."""
        return replace(self, sliced=func(self.sliced))

    def derive(self, /, **columns: str) -> "Series":
        """Add or replace columns."""
        return replace(self, sliced=derive(self.sliced, **columns))

    def drop(self, *columns: str) -> "Series":
        """Drop columns."""
        return replace(self, sliced=self.sliced.drop(*columns))

    def reduce(self, func: Callable[..., DataFrame]) -> "Series":
        """Aggregate with ``func``, sharing the scans' shuffle. It must group by key, order and ``within``."""
        # With no boundaries the slice is constant. Spark drops it from the grouping and would shuffle again.
        partition_columns = [self.key, _SLICE] if self.has_cuts else [self.key]
        return replace(
            self,
            sliced=func(self.sliced.repartition(*partition_columns), within=[_SLICE]),
        )

    def keep_last(self, tiebreaker: str, **aggs: str) -> "Series":
        """Deduplicate on key and ``order``, keeping the last row by ``tiebreaker``. Shares the scans' sort.

        ``aggs`` are aggregate expressions evaluated over each group of duplicates.
        """
        window_spec = f"PARTITION BY {self.key}, {_SLICE} ORDER BY {self.order}"
        peer_window = f"{window_spec} RANGE BETWEEN CURRENT ROW AND CURRENT ROW"
        df = derive(
            self.sliced,
            _following=f"lead({self.order}) OVER ({window_spec}, {tiebreaker})",
        )
        df = project(
            df,
            "*",
            **{name: f"{expr} OVER ({peer_window})" for name, expr in aggs.items()},
        )
        deduplicated = df.filter(f"NOT _following <=> {self.order}")
        return replace(self, sliced=deduplicated.drop("_following", tiebreaker))

    def scan(self, /, **scans: Scan) -> "Series":
        """Add one column per scan. All scans share a single shuffle and one sort per direction."""
        window_exprs = {
            name: _over(scan, scan.value, f"{self.key}, {_SLICE}", self.order)
            for name, scan in scans.items()
        }
        scanned = project(self.sliced, "*", **window_exprs)
        if not self.has_cuts:
            return replace(self, sliced=scanned)
        merge_exprs = {
            name: scan.merge.format(own=name, other=f"_other_{name}")
            for name, scan in scans.items()
        }
        joined = scanned.join(
            self._from_other_slices(scans), [self.key, _SLICE], "left"
        )
        return replace(
            self, sliced=project(joined, *self.sliced.columns, **merge_exprs)
        )

    def _from_other_slices(self, scans: dict[str, Scan]) -> DataFrame:
        aggs = {
            name: scan.summary.format(value=scan.value, order=self.order)
            for name, scan in scans.items()
        }
        sliced_rows = self.sliced.filter(f"{_SLICE} <> {_UNSLICED}")
        window_exprs = {
            f"_other_{name}": _over(scan, name, self.key, _SLICE)
            for name, scan in scans.items()
        }
        return project(
            aggregate(sliced_rows, self.key, _SLICE, **aggs),
            self.key,
            _SLICE,
            **window_exprs,
        )


def has_skewed_ties(
    df: DataFrame, n_rows: int, key: str = "city", order: str = "timestamp"
) -> bool:
    """Estimate by sampling whether one (key, order) pair fills a whole slice. Such ties cannot be split."""
    slice_size = _get_rows_per_slice(df, n_rows)
    if n_rows <= slice_size:
        return False
    sample, samples_per_slice = _sample_keys(df, slice_size, key, order)
    return (
        aggregate(sample, key, order, _n="count(*)")
        .filter(f"_n >= {samples_per_slice}")
        .count()
        > 0
    )


def _sample_keys(
    df: DataFrame, slice_size: int, key: str, order: str
) -> tuple[DataFrame, int]:
    """Return a sample of the key and order columns, and the expected number of samples per slice."""
    samples_per_slice = min(SAMPLES_PER_SLICE, slice_size)
    return (
        df.select(key, order).sample(samples_per_slice / slice_size, seed=0),
        samples_per_slice,
    )


def _over(scan: Scan, value: str, partition_by: str, order: str) -> str:
    window_spec = f"PARTITION BY {partition_by} ORDER BY {order}"
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    frames = {
        "earlier": f"{window_spec} {preceding_frame}",
        "later": f"{window_spec} DESC {preceding_frame}",
    }
    return scan.window.format(
        value=value, all=f"PARTITION BY {partition_by}", rows=window_spec, **frames
    )


def _compute_slice_boundaries(
    df: DataFrame, slice_size: int, key: str, order: str
) -> Measured:
    """Estimate balanced boundaries (``_cuts``) for each skewed key by sampling, like a range partitioner."""
    sample, samples_per_slice = _sample_keys(df, slice_size, key, order)
    ranked = derive(
        sample, _n_before=f"row_number() OVER (PARTITION BY {key} ORDER BY {order}) - 1"
    )
    boundary_rows = ranked.filter(
        f"_n_before > 0 AND _n_before % {samples_per_slice} = 0"
    )
    boundaries = aggregate(
        boundary_rows, key, _cuts=f"sort_array(collect_set({order}))"
    )
    return Measured.of(
        boundaries,
        f"octet_length(string({key})) + {_BOUNDARY_BYTES} * (size(_cuts) + 4)",
    )


def _get_rows_per_slice(df: DataFrame, n_rows: int) -> int:
    conf = df.sparkSession.conf
    half_partition_rows = n_rows // (2 * shuffle_partitions(df.sparkSession))
    default = min(max(half_partition_rows, MIN_SLICE_ROWS), MAX_SLICE_ROWS)
    return int(conf.get(SLICE_ROWS_SETTING, str(default)))
