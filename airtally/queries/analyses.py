"""Entry points for the ten standard analyses of the published readings and their combined report."""

from pyspark.sql import DataFrame, SparkSession

from airtally.analytics import cities
from airtally.plans import report
from airtally.queries import inputs
from airtally.sources.destination import Destination
from airtally.sources.tables import Tables


def avg_pm25_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by mean PM2.5."""
    return cities.avg_pm25_by_city(inputs.read_published(spark, data_dir))


def weekday_vs_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's mean PM2.5 for weekdays and weekends."""
    return cities.weekday_vs_weekend(inputs.read_published(spark, data_dir))


def day_vs_night(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's mean daytime and nighttime PM2.5."""
    return cities.day_vs_night(inputs.read_published(spark, data_dir))


def temperature_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's maximum and minimum temperature."""
    return cities.temperature_extremes(inputs.read_published(spark, data_dir))


def rush_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's pollution and weather averages for four traffic periods."""
    return cities.rush_hour_profile(inputs.read_published(spark, data_dir))


def volatility_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by air quality volatility (standard deviation)."""
    return cities.volatility_ranking(inputs.read_published(spark, data_dir))


def coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's time range and reading count."""
    return cities.coverage(inputs.read_published(spark, data_dir))


def rainy_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by number of hours with precipitation."""
    return cities.rainy_hours(inputs.read_published(spark, data_dir))


def rain_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each city's hours of drizzle and of heavy rain."""
    return cities.rain_intensity(inputs.read_published(spark, data_dir))


def worst_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day with the highest mean PM2.5 for each city."""
    return cities.worst_day(inputs.read_published(spark, data_dir))


def analysis_report(
    spark: SparkSession, data_dir: str, destination: Destination | None = None
) -> DataFrame:
    """Write all ten analyses as tables and return a scorecard with one row per city."""
    destination = destination or Destination.fresh(spark, "analyses")
    readings = report.expose_to_sql(Tables(spark, data_dir), destination)
    return report.write_analyses(readings, destination)
