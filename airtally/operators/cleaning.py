"""The cleaning pipeline, which runs the steps in their required order and reports metrics for each."""

from collections.abc import Mapping
from functools import cached_property, partial

from pyspark.sql import DataFrame

from airtally.functions.sql import aggregate, derive, literal, explode_records, project
from airtally.operators.dedup import dedup_exact
from airtally.operators.gaps import GAP_MARKER_COLUMNS, fill_gaps, annotate_gaps
from airtally.operators.impute import (
    NON_NULL_BITMASK,
    fill_global_median,
    interpolate_along,
    interpolate_linear,
)
from airtally.operators.lineage import checkpoint_with_count
from airtally.operators.ranges import (
    PARTICLE_CHECK,
    range_violation_exprs,
    repair_ranges,
)
from airtally.operators.series import POSITION, Series, has_skewed_ties
from airtally.operators.standardize import (
    drop_missing_keys,
    standardize_readings,
    with_status,
)
from airtally.operators.validation import CheckFailed
from airtally.schema import MEASURES, PHYSICAL_RANGES, READING_COLUMNS, Bounds


class CleaningPipeline:
    """A single cleaning run over raw readings. Stages are computed lazily and then reused.

    Step order matters: deduplication runs after type casting, interpolation runs before clamping,
    and gap filling uses repaired values so that inserted rows stay in range. ``order`` names a
    sortable column that gives the ingestion order.
    """

    def __init__(
        self,
        raw: DataFrame,
        aliases: DataFrame,
        order: str = "ingest_seq",
        ranges: Mapping[str, Bounds] = PHYSICAL_RANGES,
    ):
        self.raw = raw
        self.aliases = aliases
        self.order = order
        self.ranges = ranges

    @property
    def deduped(self) -> Series:
        """The typed readings, deduplicated to one row per city and timestamp."""
        return self._survivors.drop("versions")

    @property
    def interpolated(self) -> DataFrame:
        """The readings with null measures interpolated within each city's series."""
        return interpolate_linear(self.deduped).rows

    @property
    def imputed(self) -> DataFrame:
        """The interpolated readings, with the global median for measures that a city never reports."""
        return self._marked.drop("known", "versions", *GAP_MARKER_COLUMNS)

    @property
    def clean(self) -> DataFrame:
        """The repaired, gap-free readings."""
        return fill_gaps(repair_ranges(self._marked, self.ranges))

    def require_short_gaps(self, max_hours: int) -> None:
        """Raise ``CheckFailed`` if any gap exceeds ``max_hours``, for example because of a mistyped year."""
        if n_long_gaps := self._marked.filter(f"n_missing > {max_hours}").count():
            raise CheckFailed({"short_gaps": n_long_gaps})

    def report(self) -> DataFrame:
        """Return the number ``n`` of rows or values affected by each ``step``, per ``subject``."""
        counts = [
            (step, *count)
            for step, subjects in self._steps.items()
            for count in subjects.items()
        ]
        totals_df = aggregate(
            self._cities,
            **{f"_{i}": f"sum({expr})" for i, (_, _, expr) in enumerate(counts)},
        )
        unpivot_expr = explode_records(
            {
                "step": literal(step),
                "subject": literal(subject),
                "n": f"coalesce(_{i}, 0)",
            }
            for i, (step, subject, _) in enumerate(counts)
        )
        return project(totals_df, unpivot_expr)

    def report_by_city(self) -> DataFrame:
        """Return per-city counts with one column per step. Rows without a city are counted under ``''``."""
        counts = {
            f"n_{step}": f"coalesce({' + '.join(exprs.values())}, 0)"
            for step, exprs in self._steps.items()
        }
        return project(self._cities, city="coalesce(city, '')", **counts)

    @cached_property
    def _typed(self) -> tuple[DataFrame, int]:
        """The typed rows, weighted by ``copies``, and their count. Invalid rows are retained for reporting.

        Exact duplicates are pre-aggregated in an extra shuffle only if they would otherwise skew a task.
        """
        typed_df = standardize_readings(self.raw, self.aliases).select(
            *READING_COLUMNS, self.order
        )
        checkpointed_df, n_rows = checkpoint_with_count(typed_df)
        if has_skewed_ties(drop_missing_keys(checkpointed_df), n_rows):
            return checkpoint_with_count(
                dedup_exact(checkpointed_df, self.order, copies="count(*)")
            )
        return derive(checkpointed_df, copies="1L"), n_rows

    @cached_property
    def _survivors(self) -> Series:
        """The latest record per city and timestamp, with its number of distinct ``versions``."""
        typed_df, n_rows = self._typed
        valid = Series.of_saved(drop_missing_keys(typed_df.drop("copies")), n_rows)
        return valid.reduce(partial(dedup_exact, order=self.order)).keep_last(
            self.order, versions="count(*)"
        )

    @cached_property
    def _marked(self) -> DataFrame:
        return fill_global_median(
            interpolate_and_mark_gaps(self._survivors.derive(known=NON_NULL_BITMASK))
        )

    @property
    def _cities(self) -> DataFrame:
        """Per-city metrics, computed from the two stages that the pipeline already checkpoints."""
        input_metrics_df = aggregate(
            with_status(self._typed[0]),
            "city",
            loaded="sum(copies)",
            bad_timestamp="sum(IF(status = 'bad_timestamp', copies, 0))",
            missing_city="sum(IF(status = 'missing_city', copies, 0))",
        )
        cleaning_metrics_df = aggregate(
            self._marked,
            "city",
            versions="sum(versions)",
            kept="count(*)",
            inserted="sum(n_missing)",
            **{
                f"known_{name}": f"sum(getbit(known, {bit}))"
                for bit, name in enumerate(MEASURES)
            },
            **{f"filled_{name}": f"count({name})" for name in MEASURES},
            **{
                f"failed_{name}": f"count_if({sql})"
                for name, sql in range_violation_exprs(self.ranges).items()
            },
        )
        return input_metrics_df.join(cleaning_metrics_df, "city", "left")

    @property
    def _steps(self) -> dict[str, dict[str, str]]:
        """SQL count expressions over the per-city metrics, keyed by step and subject."""
        return {
            "loaded": {"all": "loaded"},
            "bad_timestamp": {"all": "bad_timestamp"},
            "missing_city": {"all": "missing_city"},
            "exact_duplicates": {
                "all": "loaded - bad_timestamp - missing_city - versions"
            },
            "key_duplicates": {"all": "versions - kept"},
            "interpolated": {
                m: f"IF(known_{m} > 0, kept - known_{m}, 0)" for m in MEASURES
            },
            "median_filled": {m: f"IF(known_{m} = 0, filled_{m}, 0)" for m in MEASURES},
            "clamped": {name: f"failed_{name}" for name in self.ranges},
            "pm10_raised": {"all": f"failed_{PARTICLE_CHECK}"},
            "inserted": {"all": "inserted"},
            "clean": {"all": "kept + inserted"},
        }


def interpolate_and_mark_gaps(deduped: Series) -> DataFrame:
    """Combine ``interpolate_linear`` and ``annotate_gaps``, the steps that need each city's rows sorted."""
    annotated = annotate_gaps(deduped, _position=POSITION)
    return interpolate_along(annotated, "_position").drop("_position").rows
