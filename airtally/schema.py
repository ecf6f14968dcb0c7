"""Column names, physical ranges and table schemas shared by every job."""

from typing import NamedTuple

WEATHER_MEASURES = (
    "temperature_2m",
    "relative_humidity_2m",
    "precipitation",
    "wind_speed_10m",
    "surface_pressure",
)
POLLUTANTS = ("pm2_5", "pm10", "nitrogen_dioxide", "ozone")
MEASURES = WEATHER_MEASURES + POLLUTANTS

KEY = ("city", "timestamp")
CITY_DAY = ("city", "reading_date")
READING_COLUMNS = KEY + MEASURES

FEED_MEASURES = {"weather": WEATHER_MEASURES, "air_quality": POLLUTANTS}


class Bounds(NamedTuple):
    """An inclusive range; ``high`` is None if there is no upper limit."""

    low: float
    high: float | None = None


# Physically valid sensor ranges, in °C, %, mm, km/h, hPa and, for pollutants, µg/m³.
PHYSICAL_RANGES = {
    "temperature_2m": Bounds(-10, 55),
    "relative_humidity_2m": Bounds(0, 100),
    "precipitation": Bounds(0),
    "wind_speed_10m": Bounds(0),
    "surface_pressure": Bounds(850, 1085),
    "pm2_5": Bounds(0),
    "pm10": Bounds(0),
    "nitrogen_dioxide": Bounds(0),
    "ozone": Bounds(0),
}

# Maximum acceptable daily mean of each pollutant, in µg/m³.
DAILY_LIMITS = {"pm2_5": 60, "pm10": 100, "nitrogen_dioxide": 80, "ozone": 100}
PM25_LIMIT = DAILY_LIMITS["pm2_5"]

_TEXT_MEASURES = ", ".join(f"{measure} STRING" for measure in MEASURES)
_TYPED_MEASURES = ", ".join(f"{measure} DOUBLE" for measure in MEASURES)

CLEAN_TABLE = "clean_air_weather"
CLEAN_SCHEMA = f"city STRING, timestamp TIMESTAMP_NTZ, {_TYPED_MEASURES}"
EXTRACT_SCHEMA = (
    f"run_at TIMESTAMP_NTZ, city STRING, timestamp STRING, {_TYPED_MEASURES}"
)

TABLE_SCHEMAS = {
    "raw_readings": f"ingest_seq BIGINT, city STRING, timestamp STRING, {_TEXT_MEASURES}",
    "published_readings": CLEAN_SCHEMA,
    "feed_responses": (
        "response_id BIGINT, run_at TIMESTAMP_NTZ, city STRING, feed STRING, body STRING"
    ),
    "csv_uploads": "upload_id BIGINT, file_name STRING, content STRING",
    "locations": "city STRING, lat DOUBLE, lon DOUBLE, utc_offset_minutes INT",
    "city_aliases": "alias STRING, city STRING",
    "feeds": "feed STRING, endpoint STRING, variables ARRAY<STRING>",
    "feed_replies": "reply_id BIGINT, url STRING, status INT, body STRING",
}
