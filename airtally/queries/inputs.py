"""Input loaders shared by the query entry points."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from airtally.operators.cleaning import CleaningPipeline
from airtally.operators.dedup import dedup_readings
from airtally.operators.standardize import (
    drop_missing_keys,
    standardize_keys,
    valid_readings,
)
from airtally.schema import KEY
from airtally.sources import feeds
from airtally.sources.tables import Tables


def read_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the published clean readings."""
    return Tables(spark, data_dir).published_readings


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw readings as ingested."""
    return Tables(spark, data_dir).raw_readings


def valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed readings with a non-null city and timestamp."""
    tables = Tables(spark, data_dir)
    return valid_readings(tables.raw_readings, tables.city_aliases)


def read_valid_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the city, timestamp and ingestion sequence number of the valid readings."""
    tables = Tables(spark, data_dir)
    keys_df = tables.read("raw_readings").selectExpr("ingest_seq", *KEY)
    return drop_missing_keys(standardize_keys(keys_df, tables.city_aliases))


def deduped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid readings, deduplicated by city and timestamp."""
    return dedup_readings(valid(spark, data_dir))


def build_cleaning_run(spark: SparkSession, data_dir: str) -> CleaningPipeline:
    """Build a cleaning pipeline for the raw readings."""
    tables = Tables(spark, data_dir)
    return CleaningPipeline(tables.raw_readings, tables.city_aliases)


def resolve_feed(spark: SparkSession, data_dir: str) -> feeds.Feed:
    """Return a fetcher that replays ``feed_replies`` if that table exists, or else calls the live feeds."""
    tables = Tables(spark, data_dir)
    policy = feeds.FetchPolicy.from_settings(spark)
    if tables.has("feed_replies"):
        return partial(
            feeds.replay_payloads, replies=tables.read("feed_replies"), policy=policy
        )
    return partial(feeds.fetch_payloads, policy=policy)
