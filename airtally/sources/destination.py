"""Output location for a job's tables, files and reports."""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from airtally.session import new_scratch_path, log
from airtally.sources import catalog, csv_files, files
from airtally.sources.versions import Audit, VersionStore

DEFAULT_DATABASE = "air_quality"


@dataclass(frozen=True)
class Destination:
    """An output directory shared by all executors, and the database its tables are registered in."""

    spark: SparkSession
    folder: str
    database: str = DEFAULT_DATABASE

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str) -> "Destination":
        """Create a destination in a new scratch directory, for a run with no previous output to resume."""
        return cls(spark, new_scratch_path(spark, prefix))

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the output directory."""
        return f"{str(self.folder).rstrip('/')}/{name}"

    def table_folder(self, name: str) -> str:
        """Return the directory that stores a table's versions."""
        return self.path(f"tables/{name}")

    def table_name(self, name: str) -> str:
        """Return the database-qualified table name, creating the database if it does not exist."""
        catalog.ensure_database(self.spark, self.database, self.path("tables"))
        return f"{self.database}.{name}"

    def write_table(
        self, df: DataFrame, name: str, audit: Audit | None = None
    ) -> DataFrame:
        """Overwrite a table if the written rows pass ``audit``, and read it back."""
        return catalog.write_table(
            df, self.table_name(name), self.table_folder(name), audit
        )

    def has_table(self, name: str) -> bool:
        """Return whether this or an earlier session has written the table to this destination."""
        return VersionStore(self.spark, self.table_folder(name)).latest() is not None

    def read_table(self, name: str) -> DataFrame:
        """Read a table written to this destination by this or an earlier session."""
        return catalog.reopen_table(
            self.spark, self.table_name(name), self.table_folder(name)
        )

    def write_csv(self, df: DataFrame, name: str) -> None:
        """Overwrite a CSV directory."""
        csv_files.write_csv(df, self.path(name))

    def read_csv(self, name: str, schema: str) -> DataFrame:
        """Read a CSV directory from this destination, preserving values exactly as written."""
        return csv_files.read_csv(
            self.spark, self.path(name), schema, multi_line=True, line_end="\n"
        )

    def write_parquet(self, df: DataFrame, name: str) -> DataFrame:
        """Overwrite a Parquet directory without registering it in the catalog, and read it back."""
        df.write.mode("overwrite").parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def report(self, name: str, /, **metrics: float | None) -> None:
        """Log a job's metrics and write them to ``reports/<name>.json``."""
        metrics_json = json.dumps(metrics)
        log.info("%s: %s", name, metrics_json)
        files.write_text(self.spark, self.path(f"reports/{name}.json"), metrics_json)
