"""Entry points for health risk, pollution driver and spatial analyses of the published readings."""

from pyspark.sql import DataFrame, SparkSession

from airtally.analytics import air_index, causes, estimates, exposure, neighbours
from airtally.queries import inputs
from airtally.schema import KEY
from airtally.sources.tables import Tables


def heat_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heat index and heat-stress tier for each reading."""
    heat_stress_df = exposure.with_heat_stress(inputs.read_published(spark, data_dir))
    return heat_stress_df.selectExpr(
        *KEY, "heat_index_c", "heat_stress", "heat_stress_order"
    )


def heat_stress_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of time each city spends in each heat-stress tier."""
    return exposure.compute_heat_stress_exposure(inputs.read_published(spark, data_dir))


def heat_and_smog_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a city has both dangerous heat and high PM2.5."""
    return exposure.find_heat_and_smog_days(inputs.read_published(spark, data_dir))


def rolling_pollutant_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling pollutant means over the trailing windows used by health limits."""
    return exposure.compute_rolling_pollutant_means(
        inputs.read_published(spark, data_dir)
    )


def air_quality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's hourly air quality index, with its category and dominant pollutant."""
    return air_index.compute_air_quality_index(inputs.read_published(spark, data_dir))


def pollution_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours when pollution is far above the city's baseline over the preceding day."""
    return exposure.detect_pollution_spikes(inputs.read_published(spark, data_dir))


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find smog episodes of at least six hours, with their duration and severity."""
    return exposure.find_pollution_episodes(inputs.read_published(spark, data_dir))


def exceedance_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each city's days above the daily limits and find its longest consecutive streak."""
    return exposure.count_exceedance_days(inputs.read_published(spark, data_dir))


def approx_pollutant_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's approximate pollutant percentiles, per month and overall."""
    return estimates.approx_pollutant_percentiles(
        inputs.read_published(spark, data_dir)
    )


def weather_pollution_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each pollutant and each weather measure per city."""
    return causes.compute_weather_pollution_correlation(
        inputs.read_published(spark, data_dir)
    )


def rain_washout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reduction in pollution for each rain event."""
    return causes.compute_rain_washout(inputs.read_published(spark, data_dir))


def weekday_effect_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each city's PM2.5 is significantly higher on weekdays."""
    return causes.run_weekday_effect_test(inputs.read_published(spark, data_dir))


def local_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's pollution profile by local hour of day."""
    tables = Tables(spark, data_dir)
    return causes.compute_local_hour_profile(
        tables.published_readings, tables.locations
    )


def neighbour_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pollution correlation for each pair of cities within 50 km of each other."""
    tables = Tables(spark, data_dir)
    return neighbours.compute_neighbour_correlation(
        tables.published_readings, tables.locations
    )


def local_pollution_excess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's daily PM2.5 with that of neighbouring cities."""
    tables = Tables(spark, data_dir)
    return neighbours.compute_local_pollution_excess(
        tables.published_readings, tables.locations
    )


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group neighbouring polluted cities into hotspot regions."""
    tables = Tables(spark, data_dir)
    return neighbours.find_hotspot_regions(tables.published_readings, tables.locations)
