"""Atomic, exactly-once commits for batches of Parquet tables."""

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from airtally.sources import files


@dataclass(frozen=True)
class Commits:
    """A snapshot of the batches committed to a directory at the time it was opened, oldest first.

    Each batch is staged in its own directory and committed by a single rename of a versioned manifest
    that lists all batches. A failed writer leaves only uncommitted files, which readers ignore. If two
    writers start from the same snapshot, the second to commit gets ``FileExistsError``.
    """

    spark: SparkSession
    folder: str
    batches: dict[str, str]

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Commits":
        """Load the latest snapshot from ``folder``, which does not have to exist yet."""
        manifest_paths = files.glob_paths(spark, f"{folder}/commits/*.json")
        return cls(
            spark,
            folder,
            (
                json.loads(files.read_text(spark, max(manifest_paths)))
                if manifest_paths
                else {}
            ),
        )

    def read(self, table: str, schema: str, latest_only: bool = False) -> DataFrame:
        """Read a table from all committed batches, or only the latest if ``latest_only`` is set."""
        paths = [
            f"{self.folder}/{batch_dir}/{table}" for batch_dir in self.batches.values()
        ]
        if not paths:
            return self.spark.range(0).selectExpr(
                f"inline(CAST(NULL AS ARRAY<STRUCT<{schema}>>))"
            )
        return self.spark.read.schema(schema).parquet(
            *(paths[-1:] if latest_only else paths)
        )

    def draft(self) -> "Draft":
        """Start a new uncommitted batch."""
        return Draft(self, f"batches/{uuid.uuid4().hex}")


@dataclass(frozen=True)
class Draft:
    """A staged batch that has not been committed yet."""

    base: Commits
    name: str

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write a table to this batch and return a DataFrame that reads the written files."""
        path = f"{self.base.folder}/{self.name}/{table}"
        df.write.parquet(path)
        return self.base.spark.read.schema(df.schema).parquet(path)

    def commit(self, batch_id: str | None = None) -> None:
        """Commit the batch, recording ``batch_id`` so that replays can be detected."""
        spark, folder = self.base.spark, self.base.folder
        batches = {
            **self.base.batches,
            self.name if batch_id is None else batch_id: self.name,
        }
        manifest_path = f"{folder}/{self.name}/batches.json"
        files.write_text(spark, manifest_path, json.dumps(batches))
        files.rename_no_overwrite(
            spark, manifest_path, f"{folder}/commits/{len(batches):012}.json"
        )
