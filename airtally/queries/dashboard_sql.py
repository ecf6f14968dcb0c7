"""DuckDB reference queries for the dashboard tables."""

from airtally.queries.common_sql import (
    GEOLOCATED_CITIES,
    POLLUTANT_VALUES,
    with_heat_index,
    with_heat_stress_tier,
)

LABELLED_POLLUTANTS = f"""
SELECT city, timestamp, pollutant, CASE pollutant WHEN 'pm2_5' THEN 'PM2.5' WHEN 'pm10' THEN 'PM10'
    WHEN 'nitrogen_dioxide' THEN 'NO2' ELSE 'Ozone' END AS label, value
FROM {POLLUTANT_VALUES}
"""

POLLUTANT_KPIS = f"""
SELECT pollutant, label, avg(value) AS avg_value, max(value) AS max_value, count(*) AS n
FROM ({LABELLED_POLLUTANTS}) GROUP BY ALL
"""

POLLUTANT_TREND = f"""
SELECT pollutant, grain, date_trunc(grain, timestamp)::DATE AS period_start,
    date_trunc('month', timestamp)::DATE AS month_start, avg(value) AS avg_value, count(*) AS n
FROM (SELECT *, unnest(['month', 'day']) AS grain FROM {POLLUTANT_VALUES}) GROUP BY ALL
"""

PEAK_BY_CITY = f"""
SELECT pollutant, city, max(value) AS peak_value,
    first(timestamp ORDER BY value DESC, timestamp) AS peak_time,
    rank() OVER (PARTITION BY pollutant ORDER BY max(value) DESC) AS peak_rank
FROM {POLLUTANT_VALUES} GROUP BY pollutant, city
"""

WEATHER_FACTOR_SPLIT = """
SELECT city, avg(temperature_2m) AS avg_temperature, avg(relative_humidity_2m) AS avg_humidity
FROM published_readings GROUP BY ALL
"""

GEO_HOTSPOTS = f"""
SELECT pollutant, city, lat, lon, avg(value) AS avg_value,
    avg(value) / nullif(max(avg(value)) OVER (PARTITION BY pollutant), 0) AS bubble_scale
FROM {POLLUTANT_VALUES} LEFT JOIN {GEOLOCATED_CITIES} USING (city) GROUP BY pollutant, city, lat, lon
"""

HOTSPOT_MAP_CELLS = f"""
SELECT pollutant, zoom, floor(lat / width)::INT AS cell_row, floor(lon / width)::INT AS cell_col,
    count(DISTINCT city) AS n_cities, avg(value) AS avg_value, max(value) AS peak_value,
    first(city ORDER BY value DESC, city) AS peak_city
FROM {POLLUTANT_VALUES}
JOIN (SELECT *, unnest([1, 2, 3]) AS zoom, unnest([8, 2, 0.5]) AS width FROM {GEOLOCATED_CITIES})
USING (city) GROUP BY ALL
"""

DAILY_CITY_FIGURES = f"""
WITH days AS (
    SELECT city, timestamp::DATE AS reading_date, date_trunc('month', timestamp)::DATE AS month_start,
        lat, lon, count(*) AS n_readings, avg(pm2_5) AS avg_pm25, max(pm2_5) AS max_pm25,
        avg(pm10) AS avg_pm10, max(pm10) AS max_pm10,
        avg(nitrogen_dioxide) AS avg_no2, max(nitrogen_dioxide) AS max_no2,
        avg(ozone) AS avg_ozone, max(ozone) AS max_ozone, avg(temperature_2m) AS avg_temperature,
        avg(relative_humidity_2m) AS avg_humidity, max(heat_index_c) AS max_heat_index_c
    FROM {with_heat_index("published_readings")} LEFT JOIN {GEOLOCATED_CITIES} USING (city) GROUP BY ALL)
FROM {with_heat_stress_tier("days", "max_heat_index_c")}
"""
