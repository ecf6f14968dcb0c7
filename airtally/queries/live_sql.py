"""DuckDB reference SQL for the streaming jobs' output tables, computed over the full input."""

from airtally.queries.common_sql import (
    GEOLOCATED_CITIES,
    VALID_ROWS,
    round_to_nine,
    render_each,
    last_per_key,
    repaired,
    with_heat_index,
)

LAST_DELIVERED_READINGS = f"""
SELECT city, timestamp, ingest_seq, {render_each("$m")} FROM {repaired(last_per_key(VALID_ROWS))}
"""

DAILY_POLLUTION = f"""
SELECT *, row_number() OVER (PARTITION BY city ORDER BY {round_to_nine("daily_pm25")} DESC, reading_date)
    = 1 AS is_worst
FROM (SELECT city, timestamp::DATE AS reading_date, count(*) AS n_values, avg(pm2_5) AS daily_pm25,
    max(pm2_5) AS peak_pm25 FROM ({LAST_DELIVERED_READINGS}) WHERE pm2_5 IS NOT NULL GROUP BY ALL)
"""

QUALITY_COUNTERS = f"""
SELECT city, timestamp::DATE AS reading_date, count(*) AS n_rows,
    count(DISTINCT hour(timestamp))::INT AS hours_seen,
    {render_each("count(*) - count($m)", separator=" + ")} AS n_missing,
    {render_each("count(*) FILTER ($m NOT BETWEEN $low AND $high)", separator=" + ")} AS n_out_of_range
FROM {VALID_ROWS} GROUP BY ALL
"""

CURRENT_CONDITIONS = f"""
SELECT DISTINCT ON (city) city, timestamp, lat, lon, temperature_2m, relative_humidity_2m,
    pm2_5, pm10, nitrogen_dioxide, ozone, heat_index_c, heat_stress
FROM {with_heat_index(f"({LAST_DELIVERED_READINGS})")} LEFT JOIN {GEOLOCATED_CITIES} USING (city)
ORDER BY city, timestamp DESC
"""

OUTAGE_ALERTS = f"""
SELECT city, lag(timestamp) OVER (PARTITION BY city ORDER BY timestamp) AS silent_from,
    timestamp AS resumed_at, (epoch_us(resumed_at) - epoch_us(silent_from)) / 3.6e9 AS silent_hours
FROM {VALID_ROWS} QUALIFY silent_hours > 3
"""

SMOG_ALERTS = f"""
SELECT city, window_start, window_start + INTERVAL 24 HOUR AS window_end, count(*) AS n_readings,
    avg(pm2_5) AS avg_pm25, max(pm2_5) AS peak_pm25
FROM (SELECT *, time_bucket(INTERVAL 6 HOUR, timestamp) - to_hours(unnest([0, 6, 12, 18]))
    AS window_start FROM published_readings)
GROUP BY ALL HAVING n_readings >= 18 AND {round_to_nine("avg_pm25")} > 60
"""

HEAT_SPELLS = f"""
WITH hot AS (
    SELECT *, (timestamp <= lag(timestamp) OVER (PARTITION BY city ORDER BY timestamp)
        + INTERVAL 1 HOUR) IS NOT TRUE AS opens
    FROM {with_heat_index("published_readings")} WHERE heat_index_c >= 41)
SELECT city, min(timestamp) AS start_time, max(timestamp) AS end_time, count(*) AS n_readings,
    max(heat_index_c) AS peak_heat_index_c
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY city ORDER BY timestamp) AS spell FROM hot)
GROUP BY city, spell
"""
