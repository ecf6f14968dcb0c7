"""Entry points that expose the output of each extraction and cleaning step, for tracing data lineage."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from airtally.analytics import data_quality, exposure
from airtally.operators import (
    dedup,
    gaps,
    profile,
    ranges,
    responses,
    spatial,
    standardize,
    uploads,
)
from airtally.plans import publish, report
from airtally.queries import inputs
from airtally.schema import CLEAN_SCHEMA, CLEAN_TABLE
from airtally.sources import catalog, feeds
from airtally.sources.destination import Destination
from airtally.sources.tables import Tables


def locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locations with valid coordinates."""
    return spatial.placed(Tables(spark, data_dir).locations)


def fetch_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch all requests and return each attempt's status and body without saving them."""
    tables = Tables(spark, data_dir)
    return inputs.resolve_feed(spark, data_dir)(
        feeds.feed_requests(tables.locations, tables.feeds)
    )


def screen_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pulls rejected by extraction, with each feed's status and reason."""
    return (
        responses.get_pull_statuses(_pulls(spark, data_dir))
        .filter("NOT accepted")
        .drop("accepted")
    )


def tag_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert hourly weather entries to raw readings, before the air quality join."""
    latest_df = responses.latest_responses(Tables(spark, data_dir).feed_responses)
    return responses.to_raw_readings(
        responses.feed_entries(responses.parse_responses(latest_df), "weather")
    )


def join_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the two feeds on time, keeping each side's response ID and array position."""
    return responses.join_feeds(_pulls(spark, data_dir))


def ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract raw readings from the saved responses without writing any output."""
    return responses.ingest(Tables(spark, data_dir).feed_responses)


def union_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw readings with the rows from the CSV uploads."""
    tables = Tables(spark, data_dir)
    return standardize.union_readings(
        tables.raw_readings, uploads.stage_uploads(tables.csv_uploads)
    )


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the raw readings."""
    return profile.table_shape(Tables(spark, data_dir).as_stored("raw_readings"))


def profile_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column types and non-null counts of the raw readings."""
    return profile.profile_schema(Tables(spark, data_dir).as_stored("raw_readings"))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 raw readings."""
    return profile.preview(Tables(spark, data_dir).as_stored("raw_readings"))


def normalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize city names in the raw readings."""
    return standardize.normalize_labels(inputs.raw(spark, data_dir))


def apply_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize city names in the raw readings and map aliases to canonical names."""
    aliases_df = Tables(spark, data_dir).city_aliases
    return standardize.apply_aliases(normalize_labels(spark, data_dir), aliases_df)


def distinct_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct city names after normalization and alias resolution."""
    return profile.distinct_labels(apply_aliases(spark, data_dir))


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse timestamps in the raw readings; unparseable values become null."""
    return standardize.parse_timestamps(inputs.raw(spark, data_dir))


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast measures in the raw readings to numbers; invalid values become null."""
    return standardize.coerce_numeric(inputs.raw(spark, data_dir))


def drop_bad_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw readings without a parseable timestamp."""
    return standardize.drop_bad_timestamps(parse_timestamps(spark, data_dir))


def drop_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed readings with a non-null city and timestamp."""
    return inputs.valid(spark, data_dir)


def dedup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from the valid readings, keeping the first ingested copy."""
    return dedup.dedup_exact(inputs.valid(spark, data_dir))


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the last ingested valid reading per city and timestamp, even if it is a stale resend."""
    return dedup.dedup_keep_last(inputs.valid(spark, data_dir))


def interpolate_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate nulls in the deduplicated readings using only each city's own series."""
    return inputs.build_cleaning_run(spark, data_dir).interpolated


def fill_global_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the global median for measures a city still lacks after interpolation."""
    return inputs.build_cleaning_run(spark, data_dir).imputed


def clip_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip each measure in the valid readings to its physical range."""
    return ranges.clip_ranges(inputs.valid(spark, data_dir))


def floor_nonnegative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip negative precipitation, wind and pollutant values in the valid readings to zero."""
    return ranges.floor_nonnegative(inputs.valid(spark, data_dir))


def enforce_at_least(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enforce PM10 >= PM2.5 in the clipped readings by raising PM10 where needed."""
    return ranges.enforce_at_least(clip_ranges(spark, data_dir))


def order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deduplicated, imputed readings where PM10 is below PM2.5."""
    return data_quality.count_pm_order_violations(
        inputs.build_cleaning_run(spark, data_dir).imputed
    )


def hourly_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the expected hourly timestamps for each city."""
    return gaps.hourly_grid(inputs.read_valid_keys(spark, data_dir))


def fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned readings with missing hours inserted, without publishing them."""
    return inputs.build_cleaning_run(spark, data_dir).clean


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for each published measure."""
    return profile.describe_numeric(inputs.read_published(spark, data_dir))


def heat_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the heat index to the published readings."""
    return exposure.with_heat_index(inputs.read_published(spark, data_dir))


def sort_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the published readings in export order."""
    return profile.sort_readings(inputs.read_published(spark, data_dir))


def write_csv(
    spark: SparkSession, data_dir: str, destination: Destination | None = None
) -> DataFrame:
    """Export the published readings as sorted CSV files and read them back."""
    destination = destination or Destination.fresh(spark, "export")
    publish.publish_csv(inputs.read_published(spark, data_dir), destination)
    return destination.read_csv(publish.CLEAN_CSV, CLEAN_SCHEMA)


def ensure_database(
    spark: SparkSession, data_dir: str, destination: Destination | None = None
) -> DataFrame:
    """Create the database if needed, register the input tables and return their row and column counts."""
    destination = destination or Destination.fresh(spark, "catalog")
    shape_dfs = (
        profile.table_shape(df).selectExpr(f"'{table_name}' AS table_name", "*")
        for table_name, df in report.catalog_inputs(
            Tables(spark, data_dir), destination
        ).items()
    )
    return reduce(DataFrame.union, shape_dfs)


def write_table(
    spark: SparkSession, data_dir: str, destination: Destination | None = None
) -> DataFrame:
    """Validate the published readings, write them to the catalog's clean table and read it back."""
    destination = destination or Destination.fresh(spark, "export")
    return publish.publish_table(inputs.read_published(spark, data_dir), destination)


def read_table(
    spark: SparkSession, data_dir: str, destination: Destination | None = None
) -> DataFrame:
    """Register the published readings in the catalog without copying them, then read the table by name."""
    destination = destination or Destination.fresh(spark, "export")
    report.expose_to_sql(Tables(spark, data_dir), destination)
    return catalog.read_table(spark, CLEAN_TABLE)


def _pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.parse_pulls(Tables(spark, data_dir).feed_responses)
