"""Entry points that run the streaming jobs until all available input is processed.

When rerun with the same ``destination``, each job processes only files added since its last run.
"""

from pyspark.sql import DataFrame, SparkSession

from airtally.sources.destination import Destination
from airtally.sources.tables import Tables
from airtally.streaming import clean, intake, monitors, readings


def stream_extract_readings(
    spark: SparkSession, data_dir: str, destination: Destination | None = None
) -> DataFrame:
    """Join feed responses as they arrive and incrementally update the raw readings."""
    tables = Tables(spark, data_dir)
    destination = destination or Destination.fresh(spark, "live")
    job = intake.live_extraction(tables.stream("feed_responses"), destination)
    return job.catch_up()


def stream_stage_uploads(
    spark: SparkSession, data_dir: str, destination: Destination | None = None
) -> DataFrame:
    """Stage each CSV upload exactly once and return the load ledger."""
    tables = Tables(spark, data_dir)
    destination = destination or Destination.fresh(spark, "live")
    job = intake.live_staging(tables.stream("csv_uploads"), destination)
    return job.catch_up()


def stream_upsert_readings(
    spark: SparkSession, data_dir: str, destination: Destination | None = None
) -> DataFrame:
    """Upsert readings by city and timestamp, keeping the most recently ingested version."""
    tables = Tables(spark, data_dir)
    destination = destination or Destination.fresh(spark, "live")
    job = readings.live_readings(
        tables.stream("raw_readings"), tables.city_aliases, destination
    )
    return job.catch_up()


def stream_clean_readings(
    spark: SparkSession, data_dir: str, destination: Destination | None = None
) -> DataFrame:
    """Incrementally update the gap-filled clean table."""
    tables = Tables(spark, data_dir)
    destination = destination or Destination.fresh(spark, "live")
    job = clean.live_clean_readings(
        tables.stream("raw_readings"), tables.city_aliases, destination
    )
    return job.catch_up()


def stream_daily_pollution(
    spark: SparkSession, data_dir: str, destination: Destination | None = None
) -> DataFrame:
    """Update daily PM2.5 aggregates and flag each city's most polluted day."""
    tables = Tables(spark, data_dir)
    destination = destination or Destination.fresh(spark, "live")
    job = readings.live_daily_pollution(
        tables.stream("raw_readings"), tables.city_aliases, destination
    )
    return job.catch_up()


def stream_quality_counters(
    spark: SparkSession, data_dir: str, destination: Destination | None = None
) -> DataFrame:
    """Count rows, distinct hours, nulls and out-of-range values per city and day."""
    tables = Tables(spark, data_dir)
    destination = destination or Destination.fresh(spark, "live")
    job = monitors.live_quality_counters(
        tables.stream("raw_readings"), tables.city_aliases, destination
    )
    return job.catch_up()


def stream_current_conditions(
    spark: SparkSession, data_dir: str, destination: Destination | None = None
) -> DataFrame:
    """Maintain each city's latest pollution, weather and heat stress for a live map."""
    tables = Tables(spark, data_dir)
    destination = destination or Destination.fresh(spark, "live")
    job = monitors.live_conditions(
        tables.stream("raw_readings"),
        tables.city_aliases,
        tables.locations,
        destination,
    )
    return job.catch_up()


def stream_outage_alerts(
    spark: SparkSession, data_dir: str, destination: Destination | None = None
) -> DataFrame:
    """Detect gaps longer than three hours in each city's feed."""
    tables = Tables(spark, data_dir)
    destination = destination or Destination.fresh(spark, "live")
    job = monitors.live_outage_alerts(
        tables.stream("raw_readings"), tables.city_aliases, destination
    )
    return job.catch_up()


def stream_smog_alerts(
    spark: SparkSession, data_dir: str, destination: Destination | None = None
) -> DataFrame:
    """Emit an alert when a city's mean PM2.5 over a 24-hour sliding window exceeds the limit."""
    tables = Tables(spark, data_dir)
    destination = destination or Destination.fresh(spark, "live")
    job = monitors.live_smog_alerts(tables.stream("published_readings"), destination)
    return job.catch_up()


def stream_heat_spells(
    spark: SparkSession, data_dir: str, destination: Destination | None = None
) -> DataFrame:
    """Track continuous periods of dangerous heat in each city."""
    tables = Tables(spark, data_dir)
    destination = destination or Destination.fresh(spark, "live")
    job = monitors.live_heat_spells(tables.stream("published_readings"), destination)
    return job.catch_up()
