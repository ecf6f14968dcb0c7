"""Merge-on-read Parquet tables for streaming updates whose cost scales with the data changed.

Rows are partitioned by time period and city bucket. A batch appends one delta (a set of files) to
each affected partition, and readers merge a partition's deltas. A partition is compacted once it
has ``COMPACT_AT`` deltas; other partitions are not rewritten. Each partition reuses a ring buffer of
slots to bound storage, and a batch is committed only once its manifest lists the slots in use.
"""

import json
import math
from collections.abc import Callable, Collection, Sequence
from contextlib import suppress
from dataclasses import astuple, dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airtally.functions.sql import aggregate, derive, project
from airtally.operators.lineage import observe_metrics
from airtally.operators.lookup import join_lookup
from airtally.sources import files
from airtally.sources.destination import Destination
from airtally.sources.versions import Audit

COMPACT_AT = 16
PERIOD_DAYS_SETTING = "spark.airtally.live.periodDays"
CITY_BUCKETS_SETTING = "spark.airtally.live.cityBuckets"

_MANIFESTS_KEPT = 3

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Partitioning:
    """A table's partition layout. It must not change between writes."""

    period_days: int
    city_buckets: int

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Partitioning":
        """Read the layout from the session config. Defaults to 7-day periods and four city buckets."""
        get_conf = spark.conf.get
        return cls(
            int(get_conf(PERIOD_DAYS_SETTING, "7")),
            int(get_conf(CITY_BUCKETS_SETTING, "4")),
        )

    def number(self, columns: Sequence[str], time: str | None) -> str:
        """Return the SQL expression for a row's partition ID.

        Uses a single period if there is no time column, and a single bucket if there is no city column.
        """
        period = (
            f"coalesce(floor(unix_date(date({time})) / {self.period_days}), 0)"
            if time
            else "0L"
        )
        bucket = (
            f"pmod(xxhash64(city), {self.city_buckets})" if "city" in columns else "0"
        )
        return f"{period} * {self.city_buckets} + {bucket}"

    def numbers_in(self, rows: DataFrame, time: str | None) -> set[int]:
        """Return the distinct partition IDs of ``rows``."""
        return {
            part
            for (part,) in rows.selectExpr(self.number(rows.columns, time))
            .distinct()
            .collect()
        }


@dataclass(frozen=True)
class Scope:
    """A row filter and partition-pruning predicate that select all rows for a subset of a table's keys."""

    keep: Transform = lambda rows: rows
    reaches: Callable[[int], bool] = lambda part: True


EVERYTHING = Scope()


def scope_to_groups(groups_df: DataFrame, time: str | None = None) -> Scope:
    """Return a scope for rows that match a row of ``groups_df`` on all of its columns.

    If given, ``time`` is the table's time column and must be one of those columns.
    """
    layout = Partitioning.from_settings(groups_df.sparkSession)
    partition_ids = layout.numbers_in(groups_df, time)
    return Scope(
        lambda rows: rows.join(groups_df, groups_df.columns, "left_semi"),
        lambda part: (part if time else part % layout.city_buckets) in partition_ids,
    )


def scope_since(cities: DataFrame, date: str) -> Scope:
    """Return a scope for the given cities' readings on or after each city's start date."""
    layout = Partitioning.from_settings(cities.sparkSession)
    min_parts = {
        p % layout.city_buckets: p
        for p in sorted(layout.numbers_in(cities, date), reverse=True)
    }
    start_times_df = project(cities, "city", _since=f"CAST({date} AS TIMESTAMP_NTZ)")

    def filter_rows(rows: DataFrame) -> DataFrame:
        joined_df = join_lookup(
            rows, start_times_df, "city", spread_by="timestamp", how="inner"
        )
        return joined_df.filter("timestamp >= _since").drop("_since")

    return Scope(
        filter_rows,
        lambda part: part >= min_parts.get(part % layout.city_buckets, math.inf),
    )


@dataclass(frozen=True)
class _Manifest:
    """A table snapshot after one batch. ``live`` maps each partition to its range of active write IDs."""

    batch_id: int
    layout: Partitioning
    schema: StructType
    live: dict[int, range]

    def text(self) -> str:
        live = [(part, writes.start, writes.stop) for part, writes in self.live.items()]
        return json.dumps(
            [self.batch_id, astuple(self.layout), self.schema.jsonValue(), live]
        )

    @classmethod
    def parse(cls, text: str) -> "_Manifest":
        batch_id, layout, schema, live = json.loads(text)
        live = {part: range(start, stop) for part, start, stop in live}
        return cls(batch_id, Partitioning(*layout), StructType.fromJson(schema), live)


class ReducedTable:
    """A table whose rows are merged by ``fold``, an associative reduce function.

    ``time`` is the column to partition by. ``fold`` must not combine rows from different periods.
    With ``compact_at=2`` the table is copy-on-write: every changed partition is rewritten, so readers
    never merge.
    """

    def __init__(
        self,
        destination: Destination,
        name: str,
        fold: Transform,
        time: str | None = None,
        compact_at: int | None = None,
    ):
        self.spark = destination.spark
        self.folder = destination.path(name)
        self.fold = fold
        self.time = time
        self.compact_at = compact_at or COMPACT_AT

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return bool(self._manifests())

    def next_batch(self) -> int:
        """Return the next expected batch ID."""
        return max(self._manifests(), default=-1) + 1

    def merge(
        self,
        batch_id: int,
        reduced_df: DataFrame,
        audit: Audit | None = None,
        gathered: bool = False,
    ) -> None:
        """Merge a batch that has already been reduced with ``fold``. Call this for every batch, in order.

        Set ``gathered`` to skip the shuffle when the rows are already clustered by table partition.
        """
        if not (base := self._before(batch_id, reduced_df.schema)):
            return
        layout, live = base.layout, dict(base.live)
        added = self._write(reduced_df, layout, live, gathered)
        if audit:
            audit(self._scan(base.schema, added))
        for part, new_writes in added.items():
            live[part] = range(live.get(part, new_writes).start, new_writes.stop)
        if to_compact := {
            part: writes
            for part, writes in live.items()
            if len(writes) >= self.compact_at
        }:
            live |= {
                part: range(writes.stop, writes.stop)
                for part, writes in to_compact.items()
            }
            live |= self._write(
                self.fold(self._scan(base.schema, to_compact)), layout, live
            )
        self._commit(_Manifest(batch_id, layout, base.schema, live))

    def rewrite(self, batch_id: int, reduced_df: DataFrame) -> None:
        """Commit a batch that overwrites every partition present in ``reduced_df``.

        Rows are written without a shuffle, so they should already be clustered by table partition.
        """
        if base := self._before(batch_id, reduced_df.schema):
            live = base.live | self._write(
                reduced_df, base.layout, base.live, gathered=True
            )
            self._commit(_Manifest(batch_id, base.layout, base.schema, live))

    def partition_of(self, rows: DataFrame) -> str:
        """Return the SQL expression for each row's partition ID."""
        return Partitioning.from_settings(self.spark).number(rows.columns, self.time)

    def read(self, scope: Scope = EVERYTHING, as_of: int | None = None) -> DataFrame:
        """Read the rows in ``scope`` as of the latest batch, or the previous one if ``as_of`` is its ID."""
        if not (manifests := self._manifests()):
            raise FileNotFoundError(f"no batch has been written to {self.folder}")
        manifest = manifests[max(manifests) if as_of is None else as_of]
        live = {
            part: writes
            for part, writes in manifest.live.items()
            if scope.reaches(part)
        }
        to_merge = {part: live.pop(part) for part in list(live) if len(live[part]) > 1}
        compacted_df = scope.keep(self._scan(manifest.schema, live))
        if not to_merge:
            return compacted_df
        return compacted_df.unionByName(
            self.fold(scope.keep(self._scan(manifest.schema, to_merge)))
        )

    def _before(self, batch_id: int, schema: StructType) -> _Manifest | None:
        """Return the base manifest for a batch, or None if the batch is already committed."""
        layout = Partitioning.from_settings(self.spark)
        manifests = self._manifests()
        base = (
            manifests[max(manifests)]
            if manifests
            else _Manifest(-1, layout, schema, {})
        )
        if base.layout != layout:
            raise RuntimeError(
                f"{self.folder} was begun with {base.layout}, which cannot be changed"
            )
        if batch_id == base.batch_id:
            return None
        if batch_id != base.batch_id + 1:
            raise RuntimeError(
                f"{self.folder} does not belong to this stream's checkpoint"
            )
        return base

    def _commit(self, manifest: _Manifest) -> None:
        path = f"{self.folder}/manifest-{manifest.batch_id % _MANIFESTS_KEPT}.json"
        files.write_text(self.spark, path, manifest.text())

    def _manifests(self) -> dict[int, _Manifest]:
        """Return the retained manifests by batch ID. A manifest truncated by a crash is not a commit."""
        manifests = []
        for path in files.glob_paths(self.spark, f"{self.folder}/manifest-*.json"):
            with suppress(json.JSONDecodeError):
                manifests.append(
                    _Manifest.parse(files.read_text(self.spark, path) or "")
                )
        return {manifest.batch_id: manifest for manifest in manifests}

    def _write(
        self,
        rows: DataFrame,
        layout: Partitioning,
        live: dict[int, range],
        gathered: bool = False,
    ) -> dict[int, range]:
        """Write each partition's rows to its next slot and return the new write IDs by partition."""
        next_ids = {part: writes.stop for part, writes in live.items()}
        slots = {
            "part": list(next_ids),
            "slot": list(map(self._slot, next_ids.values())),
        }
        slots = self.spark.createDataFrame(
            pa.table(slots, pa.schema(dict.fromkeys(slots, pa.int64())))
        )
        output_df = derive(rows, part=layout.number(rows.columns, self.time))
        output_df = output_df.join(slots.hint("broadcast"), "part", "left").fillna(
            {"slot": 0}
        )
        output_df = output_df if gathered else output_df.hint("rebalance", "part")
        observed_df, observation = observe_metrics(
            output_df, partitions="collect_set(part)"
        )
        writer = observed_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("part", "slot").parquet(f"{self.folder}/rows")
        return {
            p: range(next_ids.get(p, 0), next_ids.get(p, 0) + 1)
            for p in observation.get["partitions"]
        }

    def _scan(self, schema: StructType, live: dict[int, Collection[int]]) -> DataFrame:
        paths = [
            f"{self.folder}/rows/part={p}/slot={self._slot(write)}"
            for p in live
            for write in live[p]
        ]
        return self.spark.read.schema(schema).parquet(*paths)

    def _slot(self, write_id: int) -> int:
        return write_id % (self.compact_at + 2)


class GroupedTable:
    """A table that upserts whole groups of rows by key, such as all rows for one city."""

    def __init__(
        self,
        destination: Destination,
        name: str,
        keys: Sequence[str],
        time: str | None = None,
    ):
        self.keys = list(keys)
        self.changes = ReducedTable(destination, name, self._newest_groups, time)

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return self.changes.exists()

    def replace(
        self,
        batch_id: int,
        rows: DataFrame,
        cleared: DataFrame | None = None,
        audit: Audit | None = None,
        gathered: bool = False,
    ) -> None:
        """Replace the groups present in ``rows`` and delete any other groups listed in ``cleared``."""
        changes_df = derive(rows, _present="true")
        if cleared is not None and batch_id > 0:
            tombstones_df = derive(cleared.select(self.keys), _present="false")
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        audit_visible = audit and (lambda written_df: audit(self._visible(written_df)))
        self.changes.merge(
            batch_id, derive(changes_df, _batch=f"{batch_id}L"), audit_visible, gathered
        )

    def gather(self, rows: DataFrame) -> DataFrame:
        """Cluster rows by table partition so that each task holds only a few table partitions."""
        return (
            derive(rows, _part=self.changes.partition_of(rows))
            .hint("rebalance", "_part")
            .drop("_part")
        )

    def read(self, scope: Scope = EVERYTHING, as_of: int | None = None) -> DataFrame:
        """Read the groups in ``scope`` as of the latest batch, or the previous one if ``as_of`` is its ID."""
        return self._visible(self.changes.read(scope, as_of))

    def _newest_groups(self, changes_df: DataFrame) -> DataFrame:
        latest_batch_df = aggregate(changes_df, *self.keys, _batch="max(_batch)")
        current_df = changes_df.filter("_present").join(
            latest_batch_df, [*self.keys, "_batch"], "left_semi"
        )
        return current_df.select(changes_df.columns)

    @staticmethod
    def _visible(changes_df: DataFrame) -> DataFrame:
        return changes_df.filter("_present").drop("_present", "_batch")
