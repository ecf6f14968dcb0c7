"""Readers for the input tables, each a Parquet file or directory named ``<table>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from airtally.operators.lookup import estimate_size_bytes
from airtally.schema import CITY_DAY, CLEAN_TABLE, READING_COLUMNS, TABLE_SCHEMAS
from airtally.sources import files
from airtally.sources.destination import Destination
from airtally.sources.folded import GroupedTable
from airtally.sources.versions import VersionStore

# Spark scans at least 4 MB per task, so below this size most cores would get no rows.
SMALL_BYTES_PER_CORE = 1024 * 1024

# Repartition keys for the text tables that are expensive to parse.
_SPREAD_BY = {
    "raw_readings": ["ingest_seq"],
    "feed_responses": ["run_at", "city"],
    "csv_uploads": ["upload_id"],
}


@dataclass(frozen=True)
class Tables:
    """Reads the tables in one directory using their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the storage path of a table.

        If ``published_readings`` is missing, fall back to the latest committed version of the clean table.
        """
        destination = Destination(self.spark, self.folder)
        table_path = destination.path(f"{name}.parquet")
        if name == "published_readings" and not files.glob_paths(
            self.spark, table_path
        ):
            version_store = VersionStore(
                self.spark, destination.table_folder(CLEAN_TABLE)
            )
            if (version := version_store.latest()) is not None:
                return version_store.path(version)
        return table_path

    def has(self, name: str) -> bool:
        """Return whether the table exists in the directory."""
        return bool(files.glob_paths(self.spark, self.path(name)))

    def present(self) -> list[str]:
        """List the names of the tables that exist in the directory."""
        return [name for name in TABLE_SCHEMAS if self.has(name)]

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def optional(self, name: str) -> DataFrame:
        """Read a table, or return an empty DataFrame if it does not exist yet."""
        paths = [self.path(name)] if self.has(name) else []
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(*paths)

    def next_id(self, name: str, column: str) -> int:
        """Return ``max(column) + 1``, or 0 if the table is empty or does not exist yet."""
        return (
            self.optional(name).selectExpr(f"coalesce(max({column}) + 1, 0)").first()[0]
        )

    def as_stored(self, name: str) -> DataFrame:
        """Read a table with the schema inferred from its files."""
        return self.spark.read.parquet(self.path(name))

    def stream(self, name: str, files_per_batch: int = 1000) -> DataFrame:
        """Read a table as a stream of its existing and newly added files."""
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name])
        # The file stream source rejects a single-file path but accepts a glob that matches one file.
        path = self.path(name)
        pattern = f"{path[:-1]}[{path[-1]}]"
        return self._spread(
            name, reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)
        )

    @property
    def raw_readings(self) -> DataFrame:
        """Unparsed readings with string values; ``ingest_seq`` is their arrival order."""
        return self._spread("raw_readings", self.read("raw_readings"))

    @property
    def published_readings(self) -> DataFrame:
        """Clean readings published by earlier runs, falling back to the streaming clean table."""
        if not self.has("published_readings") and self.live_clean_table.exists():
            return self.live_clean_table.read().select(*READING_COLUMNS)
        return self.read("published_readings")

    @property
    def live_clean_table(self) -> GroupedTable:
        """The table that the cleaning stream maintains when this directory is its destination."""
        destination = Destination(self.spark, self.folder)
        return GroupedTable(
            destination, f"live/{CLEAN_TABLE}", CITY_DAY, time="reading_date"
        )

    @property
    def feed_responses(self) -> DataFrame:
        """Stored feed responses, one row per request attempt."""
        return self._spread("feed_responses", self.read("feed_responses"))

    @property
    def csv_uploads(self) -> DataFrame:
        """Uploaded CSV files, one row per file."""
        return self._spread("csv_uploads", self.read("csv_uploads"))

    @property
    def locations(self) -> DataFrame:
        """The cities to fetch, with coordinates and UTC offsets."""
        return self.read("locations")

    @property
    def city_aliases(self) -> DataFrame:
        """Mapping from former city names to their replacements."""
        return self.read("city_aliases")

    @property
    def feeds(self) -> DataFrame:
        """Each feed's endpoint and variables."""
        return self.read("feeds")

    def _spread(self, name: str, rows: DataFrame) -> DataFrame:
        """Repartition a text table that is too small for a parallel scan, so parsing uses all cores.

        Larger tables are not shuffled. Streams use the table's size at stream start.
        """
        parallelism = self.spark.sparkContext.defaultParallelism
        static_df = self.read(name) if rows.isStreaming else rows
        if (
            name not in _SPREAD_BY
            or estimate_size_bytes(static_df) >= parallelism * SMALL_BYTES_PER_CORE
        ):
            return rows
        return rows.repartition(parallelism, *_SPREAD_BY[name])
