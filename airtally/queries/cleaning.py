"""Entry points for cleaning the raw readings and publishing the result."""

from pyspark.sql import DataFrame, SparkSession

from airtally.functions.numeric import pack_sort_key
from airtally.operators import gaps, impute, names, ranges, revisions
from airtally.operators.cleaning import CleaningPipeline
from airtally.plans import export, publish, refresh, stage
from airtally.queries import inputs
from airtally.schema import READING_COLUMNS
from airtally.sources.destination import Destination
from airtally.sources.feeds import Feed
from airtally.sources.jdbc import Database
from airtally.sources.tables import Tables


def standardize_readings(
    spark: SparkSession, data_dir: str, destination: Destination | None = None
) -> DataFrame:
    """Return all raw rows with typed columns and a validation status; invalid rows are also quarantined."""
    tables = Tables(spark, data_dir)
    destination = destination or Destination.fresh(spark, "standardize")
    return stage.standardize(tables.raw_readings, tables.city_aliases, destination)


def city_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each city's raw spellings and flag whether it is in the locations table."""
    return _spellings(Tables(spark, data_dir)).orderBy("city")


def suggest_city_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest matching known city for each name missing from the locations table."""
    tables = Tables(spark, data_dir)
    unmatched_cities = (
        _spellings(tables).filter("NOT is_listed").selectExpr("city", "n_rows")
    )
    return names.suggest_aliases(unmatched_cities, tables.locations)


def resolve_alias_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each alias to its canonical name, or flag it as cyclic."""
    return names.resolve_alias_chains(Tables(spark, data_dir).city_aliases)


def dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates, then keep the latest reading per city and timestamp."""
    return inputs.deduped(spark, data_dir)


def reading_revision_history(
    spark: SparkSession, data_dir: str, destination: Destination | None = None
) -> DataFrame:
    """Write every version of each reading to support point-in-time reconstruction of the feed."""
    destination = destination or Destination.fresh(spark, "revisions")
    history = revisions.revision_history(inputs.valid(spark, data_dir))
    return destination.write_table(history, revisions.REVISIONS_TABLE)


def impute_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing measures in the deduplicated readings and count the imputed values per row."""
    return impute.impute_missing(
        inputs.build_cleaning_run(spark, data_dir).deduped
    ).rows


def repair_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair out-of-range values in the valid readings and record the repairs made to each row."""
    return ranges.repair_and_count(inputs.valid(spark, data_dir))


def find_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours missing from each city's time series."""
    return gaps.find_gaps(
        gaps.distinct_timestamps(inputs.read_valid_keys(spark, data_dir))
    )


def resample_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the readings to hour boundaries, using time-based interpolation."""
    return gaps.resample_hourly(inputs.deduped(spark, data_dir))


def clean_readings(
    spark: SparkSession, data_dir: str, destination: Destination | None = None
) -> DataFrame:
    """Clean, gap-fill and validate the raw readings, then publish the table, CSV and cleaning counts."""
    destination = destination or Destination.fresh(spark, "clean")
    return publish.publish_run(inputs.build_cleaning_run(spark, data_dir), destination)


def clean_uploaded_readings(
    spark: SparkSession, data_dir: str, destination: Destination | None = None
) -> DataFrame:
    """Stage, clean and publish uploaded CSV files, using upload and line order as the ingestion order."""
    tables = Tables(spark, data_dir)
    destination = destination or Destination.fresh(spark, "clean")
    staged = stage.stage_uploads(tables.csv_uploads, destination)
    raw = staged.selectExpr(
        *READING_COLUMNS, f"{pack_sort_key('upload_id', 'line_no', 10)} AS ingest_seq"
    )
    return publish.publish_run(CleaningPipeline(raw, tables.city_aliases), destination)


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows or values that each cleaning step drops, imputes, repairs or inserts."""
    return inputs.build_cleaning_run(spark, data_dir).report()


def approx_median_fill(
    spark: SparkSession, data_dir: str, destination: Destination | None = None
) -> DataFrame:
    """Write the readings imputed with approximate medians and list which values were imputed."""
    destination = destination or Destination.fresh(spark, "impute")
    interpolated = inputs.build_cleaning_run(spark, data_dir).interpolated
    return publish.fill_with_approx_medians(interpolated, destination)


def upsert_published_readings(
    spark: SparkSession, data_dir: str, destination: Destination | None = None
) -> DataFrame:
    """Upsert cleaned readings into the destination's history, which is seeded from the published table."""
    destination = destination or Destination.fresh(spark, "merge")
    cleaned = inputs.build_cleaning_run(spark, data_dir).clean
    return publish.merge_into_history(
        cleaned, inputs.read_published(spark, data_dir), destination
    )


def export_to_database(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Export the published readings to a SQL database, read them back and return totals per city."""
    database = database or Database.from_settings(spark)
    return export.export_readings(inputs.read_published(spark, data_dir), database)


def refresh_end_to_end(
    spark: SparkSession, data_dir: str, destination: Destination | None = None
) -> DataFrame:
    """Rebuild the published table and downstream outputs from saved responses, resuming if interrupted."""
    destination = destination or Destination.fresh(spark, "refresh")
    return refresh.refresh(Tables(spark, data_dir), destination)


def fetch_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    destination: Destination | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Fetch readings for the listed locations, then build the clean table, ten analyses and dashboard."""
    destination = destination or Destination.fresh(spark, "refresh")
    feed = feed or inputs.resolve_feed(spark, data_dir)
    return refresh.fetch_to_dashboard(Tables(spark, data_dir), feed, destination)


def _spellings(tables: Tables) -> DataFrame:
    return names.city_spellings(
        tables.read("raw_readings"), tables.city_aliases, tables.locations
    )
