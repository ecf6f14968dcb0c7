"""Incremental updates to the clean table that match the result of a full cleaning run.

A new row affects interpolated values back to the last non-null value of each measure. Each batch
therefore rewrites a city from its last complete day before the new rows, i.e. a day with a value for
every measure the city has ever reported. Global medians come from value counts updated per batch,
and a city that is missing a measure is rewritten only when that measure's median changes.
"""

from functools import partial

from pyspark.sql import DataFrame

from airtally.functions.clock import date_of
from airtally.functions.sql import aggregate, derive, project
from airtally.operators.cleaning import interpolate_and_mark_gaps
from airtally.operators.dedup import dedup_exact
from airtally.operators.gaps import fill_gaps
from airtally.operators.impute import NON_NULL_BITMASK, fill_nulls
from airtally.operators.ranges import repair_ranges
from airtally.operators.ranking import add_tallies, compute_medians, count_values
from airtally.operators.series import Series
from airtally.operators.standardize import valid_readings
from airtally.operators.validation import require_publishable
from airtally.schema import CITY_DAY, MEASURES
from airtally.session import log, run_concurrently
from airtally.sources.destination import Destination
from airtally.sources.folded import (
    EVERYTHING,
    ReducedTable,
    GroupedTable,
    Scope,
    scope_to_groups,
    scope_since,
)
from airtally.sources.tables import Tables
from airtally.streaming.job import LiveJob

# A batch that spans more table partitions than this is repartitioned before it is written.
MAX_FILES_PER_TASK = 64


def live_clean_readings(
    raw_df: DataFrame, aliases_df: DataFrame, destination: Destination
) -> LiveJob:
    """Maintain the clean table. It keeps its last valid state while a measure is missing for all cities."""
    tables = _CleanTables(destination)
    stream_df = valid_readings(raw_df, aliases_df)
    return LiveJob(
        "live_clean_readings", destination, stream_df, tables.update, tables.read
    )


class _CleanTables:
    """The clean table and the state tables needed to update it incrementally."""

    def __init__(self, destination: Destination):
        self.destination = destination
        self.versions = ReducedTable(
            destination, "live/cleaning/versions", dedup_exact, time="timestamp"
        )
        self.interpolated = GroupedTable(
            destination, "live/cleaning/interpolated", CITY_DAY, "reading_date"
        )
        self.days = GroupedTable(
            destination, "live/cleaning/days", CITY_DAY, "reading_date"
        )
        self.tallies = ReducedTable(destination, "live/cleaning/tallies", add_tallies)
        self.clean = Tables(destination.spark, destination.folder).live_clean_table

    def read(self) -> DataFrame:
        """Return the clean readings."""
        return self.clean.read().drop("reading_date")

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of valid readings."""
        n_partitions = (
            batch_df.selectExpr(self.versions.partition_of(batch_df)).distinct().count()
        )
        self.versions.merge(
            batch_id, dedup_exact(batch_df), gathered=n_partitions <= MAX_FILES_PER_TASK
        )
        if batch_id == 0:
            versions_df = self.versions.read()
            self._interpolate(
                batch_id, Series.of_saved(versions_df, versions_df.count()), EVERYTHING
            )
            self._publish(batch_id, compute_medians(self.tallies.read()), EVERYTHING)
            return

        scope_df = _get_recompute_ranges(
            batch_df,
            self.days.read(
                scope_to_groups(batch_df.select("city").distinct()), as_of=batch_id - 1
            ),
        )
        scope_df = self.destination.write_parquet(scope_df, "live/cleaning/scope")
        # Add a placeholder row at each city's first timestamp to keep its time grid aligned on partial reads.
        context_df = self.versions.read(scope_since(scope_df, "read_from")).unionByName(
            project(scope_df, "city", timestamp="first_time"), allowMissingColumns=True
        )
        self._interpolate(
            batch_id, Series.of(context_df), scope_since(scope_df, "write_from")
        )

        previous_medians, medians = run_concurrently(
            self.destination.spark,
            lambda: compute_medians(self.tallies.read(as_of=batch_id - 1)),
            lambda: compute_medians(self.tallies.read()),
        )
        if changed_measures := [
            name for name in MEASURES if previous_medians.get(name) != medians.get(name)
        ]:
            scope_df = self._with_cities_lacking(changed_measures, scope_df)
        self._publish(batch_id, medians, scope_since(scope_df, "write_from"))

    def _interpolate(self, batch_id: int, versions: Series, write_scope: Scope) -> None:
        deduped = versions.derive(known=NON_NULL_BITMASK).keep_last(
            "ingest_seq", ever_sent="bit_or(known)"
        )
        df = interpolate_and_mark_gaps(deduped)
        self.interpolated.replace(
            batch_id, write_scope.keep(derive(df, reading_date=date_of("timestamp")))
        )

        updated_df = self.interpolated.read(write_scope)
        count_deltas_df = count_values(updated_df, MEASURES)
        if batch_id > 0:
            old_counts_df = count_values(
                self.interpolated.read(write_scope, as_of=batch_id - 1), MEASURES
            )
            count_deltas_df = add_tallies(
                count_deltas_df.union(derive(old_counts_df, n="-n"))
            )
        days_df = aggregate(
            updated_df,
            *CITY_DAY,
            first_time="min(timestamp)",
            known="bit_or(known)",
            ever_sent="bit_or(ever_sent)",
        )
        run_concurrently(
            self.destination.spark,
            partial(self.tallies.merge, batch_id, count_deltas_df),
            partial(self.days.replace, batch_id, days_df),
        )

    def _with_cities_lacking(
        self, measures: list[str], scope_df: DataFrame
    ) -> DataFrame:
        bitmask = sum(1 << MEASURES.index(name) for name in measures)
        cities_df = aggregate(
            self.days.read(),
            "city",
            known="bit_or(known)",
            write_from="min(reading_date)",
        )
        incomplete_cities_df = cities_df.filter(
            f"known & {bitmask} <> {bitmask}"
        ).select("city", "write_from")
        combined_df = incomplete_cities_df.union(
            scope_df.select(incomplete_cities_df.columns)
        )
        widened_scope_df = aggregate(combined_df, "city", write_from="min(write_from)")
        return self.destination.write_parquet(
            widened_scope_df, "live/cleaning/widened_scope"
        )

    def _publish(
        self, batch_id: int, medians: dict[str, float], write_scope: Scope
    ) -> None:
        df = self.interpolated.read(write_scope)
        if missing_measures := [name for name in MEASURES if name not in medians]:
            log.warning(
                "clean table not updated: no city has reported %s",
                ", ".join(missing_measures),
            )
            df = df.filter("false")
        # A full read already matches the output partitioning, so only gap-fill rows need a shuffle.
        is_full_rewrite = write_scope is EVERYTHING
        repartition_fn = self.clean.gather if is_full_rewrite else None
        self.clean.replace(
            batch_id,
            fill_gaps(
                repair_ranges(fill_nulls(df, medians)),
                keep=["reading_date"],
                arrange=repartition_fn,
            ),
            audit=lambda written_df: require_publishable(
                written_df.drop("reading_date"), allow_empty=True
            ),
            gathered=is_full_rewrite,
        )


def _get_recompute_ranges(batch_df: DataFrame, days_df: DataFrame) -> DataFrame:
    """Return ``first_time`` and the ``write_from`` and ``read_from`` dates for each city in the batch.

    The dates are the city's last two complete days before the batch, because rewriting a day needs
    the non-null values of an earlier one. Each falls back to the city's first day.
    """
    incoming_df = aggregate(
        batch_df,
        "city",
        first_time="min(timestamp)",
        ever_sent=f"bit_or({NON_NULL_BITMASK})",
    )
    history_df = days_df.unionByName(
        derive(incoming_df, touched_from=date_of("first_time")),
        allowMissingColumns=True,
    )
    city_window = "OVER (PARTITION BY city)"
    is_complete = f"known = bit_or(ever_sent) {city_window} AND reading_date < min(touched_from) {city_window}"
    complete_days_desc = "sort_array(collect_list(complete_day), false)"
    return aggregate(
        derive(history_df, complete_day=f"IF({is_complete}, reading_date, NULL)"),
        "city",
        first_time="min(first_time)",
        write_from=f"coalesce(get({complete_days_desc}, 0), {date_of('min(first_time)')})",
        read_from=f"coalesce(get({complete_days_desc}, 1), {date_of('min(first_time)')})",
    )
