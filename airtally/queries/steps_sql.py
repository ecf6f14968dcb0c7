"""DuckDB SQL for the expected output of each individual pipeline step."""

from airtally.queries import common_sql as common
from airtally.queries import ingestion_sql, quality_sql
from airtally.schema import POLLUTANTS, TABLE_SCHEMAS

GEOLOCATED_LOCATIONS = f"FROM {common.GEOLOCATED_CITIES}"
SKIPPED_PULLS = f"SELECT * EXCLUDE (accepted) FROM ({ingestion_sql.PULL_VERDICTS}) WHERE NOT accepted"
WEATHER_READINGS = (
    f"SELECT * RENAME (time_text AS timestamp) FROM {ingestion_sql.WEATHER_ENTRIES}"
)
JOINED_FEEDS = f"FROM {ingestion_sql.PAIRED_ENTRIES}"
ALL_DELIVERED_ROWS = (
    f"FROM raw_readings UNION ALL BY NAME ({ingestion_sql.STAGED_LINES})"
)

_SHAPE = (
    "count(*) AS n_rows, (SELECT count(*) FROM (DESCRIBE $m))::INT AS n_cols FROM $m"
)
RAW_SHAPE = common.render_each(f"SELECT {_SHAPE}", ["raw_readings"])
TABLE_SHAPES = common.render_each(
    f"SELECT '$m' AS table_name, {_SHAPE}", TABLE_SCHEMAS, " UNION ALL "
)
RAW_COLUMNS = f"""
SELECT column_name, replace(lower(column_type), 'varchar', 'string') AS dtype, n_rows, non_null, n_cols
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM raw_readings) ON COLUMNS(*)
    INTO NAME column_name VALUE non_null)
JOIN (DESCRIBE raw_readings) USING (column_name), ({RAW_SHAPE})
"""
FIRST_RAW_ROWS = "FROM raw_readings ORDER BY ingest_seq LIMIT 20"

NORMALIZED_NAMES = f"""
SELECT r.* REPLACE (tidy AS city) FROM raw_readings r
LEFT JOIN (SELECT city, {common.as_normalized_name("city")} AS tidy FROM raw_readings GROUP BY city) n
ON n.city = r.city
"""
CANONICAL_NAMES = f"""
SELECT r.* REPLACE (coalesce(a.city, r.city) AS city)
FROM ({NORMALIZED_NAMES}) r LEFT JOIN city_aliases a ON a.alias = r.city
"""
DISTINCT_CITIES = (
    f"SELECT DISTINCT city FROM ({CANONICAL_NAMES}) WHERE city IS NOT NULL"
)
PARSED_TIMES = (
    f"SELECT * REPLACE ({common.as_time('timestamp')} AS timestamp) FROM raw_readings"
)
PARSED_NUMBERS = f"""
SELECT * REPLACE ({common.render_each(common.as_number("$m") + " AS $m")}) FROM raw_readings
"""
VALID_TIMESTAMP_ROWS = f"FROM ({PARSED_TIMES}) WHERE timestamp IS NOT NULL"
VALID_KEY_ROWS = f"FROM {common.VALID_ROWS}"

EXACT_DEDUPED_ROWS = f"""
SELECT * EXCLUDE (ingest_seq), ingest_seq FROM {common.without_exact_duplicates(common.VALID_ROWS)}
"""
LAST_ARRIVALS = f"""
SELECT city, timestamp, * EXCLUDE (city, timestamp) FROM {common.last_per_key(common.VALID_ROWS)}
"""
INTERPOLATED_READINGS = f"FROM {common.INTERPOLATED_ROWS}"
MEDIAN_FILLED_READINGS = f"FROM {common.IMPUTED_ROWS}"

CLAMPED_READINGS = f"FROM {common.clamped(common.VALID_ROWS)}"
FLOORED_READINGS = f"""
FROM {common.clamped(common.VALID_ROWS, ("precipitation", "wind_speed_10m", *POLLUTANTS))}
"""
PM10_ADJUSTED_READINGS = f"FROM {common.repaired(common.VALID_ROWS)}"
ORDER_VIOLATIONS = f"""
SELECT count(*) AS n_bad FROM {common.clamped(common.IMPUTED_ROWS)} WHERE round(pm10, 9) < round(pm2_5, 9)
"""
HOURLY_GRID = f"FROM {common.hourly_grid(common.VALID_ROWS)}"

PUBLISHED_READINGS = "FROM published_readings ORDER BY city, timestamp"
PUBLISHED_STATISTICS = f"""
SELECT column_name, count(x) AS n_numbers, {quality_sql.STATISTICS}
FROM (SELECT column_name, value AS x FROM {common.unpivoted("published_readings", "column_name")})
GROUP BY column_name
"""
HEAT_INDEX = f"""
SELECT * EXCLUDE (heat_stress, heat_stress_order) FROM {common.with_heat_index("published_readings")}
"""
