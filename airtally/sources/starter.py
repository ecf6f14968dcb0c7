"""Seed lookup tables for a new installation. Any tables with the same schemas can replace them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from airtally.schema import FEED_MEASURES, TABLE_SCHEMAS

INDIA_OFFSET_MINUTES = 330

# Ten Indian cities with their latitude and longitude.
CITIES = (
    ("Delhi", 28.6139, 77.2090),
    ("Mumbai", 19.0760, 72.8777),
    ("Bengaluru", 12.9716, 77.5946),
    ("Kolkata", 22.5726, 88.3639),
    ("Chennai", 13.0827, 80.2707),
    ("Hyderabad", 17.3850, 78.4867),
    ("Ahmedabad", 23.0225, 72.5714),
    ("Pune", 18.5204, 73.8567),
    ("Jaipur", 26.9124, 75.7873),
    ("Gulbarga", 17.3376, 76.8379),
)

# (former name, current name) pairs for the cities above.
CITY_ALIASES = (
    ("Bangalore", "Bengaluru"),
    ("Calcutta", "Kolkata"),
    ("Madras", "Chennai"),
    ("Bombay", "Mumbai"),
)


def build_seed_tables(
    spark: SparkSession, endpoints: Mapping[str, str]
) -> dict[str, DataFrame]:
    """Build the ``locations``, ``city_aliases`` and ``feeds`` tables using the given feed endpoints."""
    seed_data = {
        "locations": [(*city, INDIA_OFFSET_MINUTES) for city in CITIES],
        "city_aliases": list(CITY_ALIASES),
        "feeds": [
            (feed, endpoints[feed], list(measures))
            for feed, measures in FEED_MEASURES.items()
        ],
    }
    return {
        name: spark.createDataFrame(rows, TABLE_SCHEMAS[name])
        for name, rows in seed_data.items()
    }
