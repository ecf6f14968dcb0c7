"""Versioned directories with atomic commits, so a failed write never exposes partial data."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airtally.sources import files

Audit = Callable[[DataFrame], object]

_COMMIT_MARKER = "/_COMMITTED_"


@dataclass(frozen=True)
class VersionStore:
    """Rotates numbered versions through a fixed number of slots to bound storage use.

    A writer overwrites the oldest slot and then creates a commit marker. Until the marker exists,
    readers continue to see the previously committed versions.
    """

    spark: SparkSession
    folder: str
    slots: int = 2

    def path(self, version: int) -> str:
        """Return the slot directory for a version."""
        return f"{self.folder}/slot-{version % self.slots}"

    def latest(self) -> int | None:
        """Return the latest committed version, or None if nothing has been committed."""
        markers = files.glob_paths(self.spark, f"{self.folder}/slot-*{_COMMIT_MARKER}*")
        return max(
            (int(marker.rpartition(_COMMIT_MARKER)[2]) for marker in markers),
            default=None,
        )

    def write(self, version: int, df: DataFrame, audit: Audit | None = None) -> None:
        """Write a version as Parquet and commit it, unless ``audit`` raises on the written rows."""
        df.write.mode("overwrite").parquet(self.path(version))
        if audit:
            audit(self.spark.read.schema(df.schema).parquet(self.path(version)))
        files.write_text(
            self.spark, f"{self.path(version)}/_schema.json", df.schema.json()
        )
        files.write_text(
            self.spark, f"{self.path(version)}{_COMMIT_MARKER}{version}", ""
        )

    def schema(self, version: int) -> StructType:
        """Return the schema of a committed version."""
        schema_json = files.read_text(self.spark, f"{self.path(version)}/_schema.json")
        return StructType.fromJson(json.loads(schema_json))
