"""Entry points for the dashboard tables. ``pollutant`` filters to one pollutant; the default is all four."""

from pyspark.sql import DataFrame, SparkSession

from airtally.analytics import dashboard
from airtally.plans import report
from airtally.queries import inputs
from airtally.sources.destination import Destination
from airtally.sources.tables import Tables


def select_pollutant(
    spark: SparkSession, data_dir: str, pollutant: str | None = None
) -> DataFrame:
    """Return the readings in long format for the dashboard's pollutant selector."""
    return dashboard.select_pollutant(inputs.read_published(spark, data_dir), pollutant)


def pollutant_kpis(
    spark: SparkSession, data_dir: str, pollutant: str | None = None
) -> DataFrame:
    """Return each pollutant's overall mean, maximum and reading count."""
    return dashboard.pollutant_kpis(_summary(spark, data_dir), pollutant)


def pollutant_trend(
    spark: SparkSession, data_dir: str, pollutant: str | None = None
) -> DataFrame:
    """Return each pollutant's monthly and daily means."""
    return dashboard.pollutant_trend(
        _summary(spark, data_dir, dashboard.BY_DATE), pollutant
    )


def peak_by_city(
    spark: SparkSession, data_dir: str, pollutant: str | None = None
) -> DataFrame:
    """Rank cities by their peak value of each pollutant."""
    readings = inputs.read_published(spark, data_dir)
    return dashboard.peak_by_city(
        dashboard.summarize(readings, "city"), readings, pollutant
    )


def weather_factor_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's mean temperature and humidity."""
    return dashboard.weather_factor_split(_summary(spark, data_dir, "city"))


def geo_hotspots(
    spark: SparkSession, data_dir: str, pollutant: str | None = None
) -> DataFrame:
    """Return map coordinates and a bubble size for each city and pollutant."""
    city_summary = _summary(spark, data_dir, "city")
    return dashboard.geo_hotspots(
        city_summary, Tables(spark, data_dir).locations, pollutant
    )


def hotspot_map_cells(
    spark: SparkSession, data_dir: str, pollutant: str | None = None
) -> DataFrame:
    """Aggregate pollutant levels by map grid cell at three zoom levels."""
    city_summary = _summary(spark, data_dir, "city")
    return dashboard.hotspot_map_cells(
        city_summary, Tables(spark, data_dir).locations, pollutant
    )


def dashboard_refresh(
    spark: SparkSession, data_dir: str, destination: Destination | None = None
) -> DataFrame:
    """Overwrite every dashboard table and return the daily metrics per city."""
    tables = Tables(spark, data_dir)
    destination = destination or Destination.fresh(spark, "dashboard")
    return report.refresh_dashboard(
        tables.published_readings, tables.locations, destination
    )


def _summary(spark: SparkSession, data_dir: str, *keys: str) -> DataFrame:
    return dashboard.summarize(inputs.read_published(spark, data_dir), *keys)
