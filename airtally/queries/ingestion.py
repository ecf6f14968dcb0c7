"""Entry points for ingesting readings from feeds and CSV uploads."""

from pyspark.sql import DataFrame, SparkSession

from airtally.analytics import data_quality, feed_health
from airtally.operators import gaps, responses, uploads
from airtally.operators.standardize import standardize_keys
from airtally.plans import extract, stage
from airtally.queries import inputs
from airtally.sources import feeds
from airtally.sources.destination import Destination
from airtally.sources.tables import Tables


def feed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the request URL for each location and feed."""
    tables = Tables(spark, data_dir)
    return feeds.feed_requests(tables.locations, tables.feeds)


def fetch_feed_responses(
    spark: SparkSession,
    data_dir: str,
    destination: Destination | None = None,
    feed: feeds.Feed | None = None,
) -> DataFrame:
    """Start a run that fetches every feed for every location and saves the raw responses."""
    destination = destination or Destination.fresh(spark, "fetch")
    feed = feed or inputs.resolve_feed(spark, data_dir)
    return extract.fetch_and_save(feed_requests(spark, data_dir), feed, destination)


def pending_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests from the latest run that have no usable response yet."""
    tables = Tables(spark, data_dir)
    return feed_health.pending_requests(tables.locations, tables.feed_responses)


def fetch_pending_responses(
    spark: SparkSession,
    data_dir: str,
    destination: Destination | None = None,
    feed: feeds.Feed | None = None,
) -> DataFrame:
    """Resume an interrupted run: fetch only pending requests, then write existing and new responses."""
    destination = destination or Destination.fresh(spark, "fetch")
    feed = feed or inputs.resolve_feed(spark, data_dir)
    return extract.complete_latest_run(Tables(spark, data_dir), feed, destination)


def screen_responses(
    spark: SparkSession, data_dir: str, destination: Destination | None = None
) -> DataFrame:
    """Validate both responses of each pull and quarantine responses from rejected pulls."""
    destination = destination or Destination.fresh(spark, "screen")
    return extract.screen(Tables(spark, data_dir).feed_responses, destination)


def flatten_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten usable responses into hourly rows per feed and attempt."""
    deduped_df = responses.deduplicate_responses(Tables(spark, data_dir).feed_responses)
    return responses.flatten_hourly(responses.parse_responses(deduped_df))


def extract_raw_readings(
    spark: SparkSession, data_dir: str, destination: Destination | None = None
) -> DataFrame:
    """Extract raw readings from the saved responses and write them as CSV."""
    destination = destination or Destination.fresh(spark, "extract")
    return extract.extract(Tables(spark, data_dir).feed_responses, destination)


def feed_join_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hours dropped or duplicated per pull when its feeds are joined on time."""
    return feed_health.feed_join_losses(Tables(spark, data_dir).feed_responses)


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift per feed: expected, missing and extra variables, with their units."""
    tables = Tables(spark, data_dir)
    return feed_health.feed_schema_drift(tables.feed_responses, tables.feeds)


def forecast_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feeds' forecast error by measure and lead time."""
    readings_df = responses.ingest(Tables(spark, data_dir).feed_responses)
    return feed_health.forecast_error_by_lead(readings_df)


def upload_header_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each CSV upload's header against the expected columns."""
    return uploads.header_report(Tables(spark, data_dir).csv_uploads)


def stage_csv_uploads(
    spark: SparkSession, data_dir: str, destination: Destination | None = None
) -> DataFrame:
    """Overwrite the staging table with rows from the CSV uploads and read it back."""
    destination = destination or Destination.fresh(spark, "stage")
    return stage.stage_uploads(Tables(spark, data_dir).csv_uploads, destination)


def backfill_from_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed readings from CSV uploads for hours missing from the raw readings."""
    tables = Tables(spark, data_dir)
    gaps_df = gaps.find_gaps(
        gaps.distinct_timestamps(inputs.read_valid_keys(spark, data_dir))
    )
    uploads_df = standardize_keys(
        uploads.stage_uploads(tables.csv_uploads), tables.city_aliases
    )
    return data_quality.recover_readings_from_uploads(gaps_df, uploads_df)
