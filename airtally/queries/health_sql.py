"""DuckDB reference SQL for the health-risk queries."""

from airtally.queries.common_sql import (
    DAILY_MEANS,
    HOURLY_MEANS,
    GEOLOCATED_CITIES,
    POLLUTANT_VALUES,
    TIER_NAMES,
    round_to_nine,
    unpivoted,
    with_heat_index,
)
from airtally.schema import POLLUTANTS, WEATHER_MEASURES

_HEAT_INDEX_ROWS = with_heat_index("published_readings")

_NEIGHBOURS = f"""(
    SELECT a.city AS city_a, b.city AS city_b,
        2 * 6371 * asin(least(1, sqrt(sin(radians(a.lat - b.lat) / 2) ^ 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lon - b.lon) / 2) ^ 2)))
        AS distance_km
    FROM {GEOLOCATED_CITIES} a JOIN {GEOLOCATED_CITIES} b ON a.city <> b.city WHERE distance_km <= 50)"""

HEAT_STRESS = f"SELECT city, timestamp, heat_index_c, heat_stress, heat_stress_order FROM {_HEAT_INDEX_ROWS}"

HEAT_STRESS_EXPOSURE = f"""
SELECT city, tier AS heat_stress_order, {TIER_NAMES}[tier] AS heat_stress,
    count(*) FILTER (own = tier) AS n_readings, n_readings / count(*) AS share,
    count(DISTINCT day) FILTER (highest = tier) AS n_days
FROM (SELECT city, timestamp::DATE AS day, heat_stress_order AS own, unnest([1, 2, 3, 4, 5]) AS tier,
    max(heat_stress_order) OVER (PARTITION BY city, timestamp::DATE) AS highest FROM {_HEAT_INDEX_ROWS})
GROUP BY city, tier
"""

HEAT_AND_SMOG_DAYS = f"""
SELECT city, timestamp::DATE AS reading_date, max(heat_index_c) AS max_heat_index_c,
    avg(pm2_5) AS daily_pm25, count(*) FILTER (heat_index_c >= 41 AND pm2_5 > 60) AS n_joint
FROM {_HEAT_INDEX_ROWS} GROUP BY ALL HAVING max_heat_index_c >= 41 AND {round_to_nine("daily_pm25")} > 60
"""

ROLLING_POLLUTANT_MEANS = f"""
SELECT city, hour_start, avg(pm2_5) OVER w24 AS pm25_24h, avg(pm10) OVER w24 AS pm10_24h,
    avg(ozone) OVER w8 AS ozone_8h,
    (count(*) OVER w24)::INT AS hours_24h, (count(*) OVER w8)::INT AS hours_8h
FROM {HOURLY_MEANS}
WINDOW w24 AS (PARTITION BY city ORDER BY hour_start RANGE INTERVAL 23 HOUR PRECEDING),
    w8 AS (PARTITION BY city ORDER BY hour_start RANGE INTERVAL 7 HOUR PRECEDING)
"""

POLLUTION_SPIKES = f"""
SELECT city, pollutant, hour_start, value AS hourly_value,
    avg(value) OVER baseline AS baseline_mean, stddev_pop(value) OVER baseline AS baseline_std
FROM {unpivoted(HOURLY_MEANS, "pollutant", POLLUTANTS)}
WINDOW baseline AS (PARTITION BY city, pollutant ORDER BY hour_start
    RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING)
QUALIFY count(*) OVER baseline >= 12 AND value - baseline_mean - 3 * baseline_std > 0.000001
"""

_ISLAND_KEY = (
    "hour_start - to_hours(row_number() OVER (PARTITION BY city ORDER BY hour_start))"
)

POLLUTION_EPISODES = f"""
SELECT city, min(hour_start) AS start_hour, max(hour_start) AS end_hour, count(*) AS n_hours,
    avg(pm2_5) AS avg_pm25, max(pm2_5) AS peak_pm25
FROM (SELECT *, {_ISLAND_KEY} AS episode FROM {HOURLY_MEANS} WHERE {round_to_nine("pm2_5")} > 60)
GROUP BY city, episode HAVING n_hours >= 6
"""

EXCEEDANCE_DAYS = f"""
WITH days AS (
    SELECT city, pollutant, reading_date, {round_to_nine("value")} > CASE pollutant
        WHEN 'pm2_5' THEN 60 WHEN 'nitrogen_dioxide' THEN 80 ELSE 100 END AS exceeds
    FROM {unpivoted(DAILY_MEANS, "pollutant", POLLUTANTS)}),
streaks AS (
    SELECT city, pollutant, exceeds, count(*) AS n
    FROM (SELECT *, reading_date - (row_number()
        OVER (PARTITION BY city, pollutant, exceeds ORDER BY reading_date))::INT AS streak FROM days)
    GROUP BY city, pollutant, exceeds, streak)
SELECT city, pollutant, sum(n)::BIGINT AS n_days, sum(if(exceeds, n, 0))::BIGINT AS days_over,
    max(if(exceeds, n, 0)) AS longest_streak
FROM streaks GROUP BY ALL
"""

WEATHER_POLLUTION_CORRELATION = f"""
WITH levels AS (SELECT * RENAME (value AS level) FROM {POLLUTANT_VALUES})
SELECT city, weather_measure, pollutant, count(*) AS n,
    CASE WHEN count(DISTINCT value) > 1 AND count(DISTINCT level) > 1 THEN corr(value, level) END
        AS correlation
FROM {unpivoted("levels", "weather_measure", WEATHER_MEASURES)} GROUP BY ALL
"""

RAIN_WASHOUT = f"""
WITH hours AS {HOURLY_MEANS},
spells AS (
    SELECT city, min(hour_start) AS start_hour, count(*) AS n_hours, sum(precipitation) AS total_mm
    FROM (SELECT *, {_ISLAND_KEY} AS spell FROM hours WHERE precipitation > 0) GROUP BY city, spell)
SELECT s.*, b.pm2_5 AS pm25_before, a.pm2_5 AS pm25_after, a.pm2_5 / nullif(b.pm2_5, 0) AS pm25_ratio
FROM spells s
LEFT JOIN hours b ON b.city = s.city AND b.hour_start = start_hour - INTERVAL 1 HOUR
LEFT JOIN hours a ON a.city = s.city AND a.hour_start = start_hour + to_hours(n_hours)
"""

LOCAL_HOUR_PROFILE = """
SELECT city, if(isodow(clock) > 5, 'Weekend', 'Weekday') AS day_type, hour(clock)::INT AS local_hour,
    utc_offset_minutes IS NOT NULL AS offset_known, count(*) AS n, avg(pm2_5) AS avg_pm25,
    avg(nitrogen_dioxide) AS avg_no2
FROM (SELECT *, timestamp + to_minutes(coalesce(utc_offset_minutes, 0)) AS clock
    FROM published_readings LEFT JOIN locations USING (city))
GROUP BY ALL
"""

NEIGHBOUR_CORRELATION = f"""
WITH hours AS (SELECT city, hour_start, {round_to_nine("pm2_5")}::DOUBLE AS level FROM {HOURLY_MEANS})
SELECT city_a, city_b, distance_km, count(*) AS n_hours,
    CASE WHEN count(DISTINCT a.level) > 1 AND count(DISTINCT b.level) > 1
        THEN corr(a.level, b.level) END AS correlation
FROM {_NEIGHBOURS} JOIN hours a ON a.city = city_a
JOIN hours b ON b.city = city_b AND b.hour_start = a.hour_start
WHERE city_a < city_b GROUP BY ALL HAVING n_hours >= 24
"""

LOCAL_POLLUTION_EXCESS = f"""
WITH days AS (FROM {DAILY_MEANS} SEMI JOIN {GEOLOCATED_CITIES} USING (city)),
around AS (
    SELECT city_a AS city, reading_date, count(*) AS n,
        weighted_avg(pm2_5, 1 / greatest(distance_km, 1) ^ 2) AS background_pm25
    FROM {_NEIGHBOURS} JOIN days ON days.city = city_b GROUP BY ALL)
SELECT city, reading_date, pm2_5 AS daily_pm25, coalesce(n, 0) AS n_neighbours, background_pm25,
    pm2_5 / nullif(background_pm25, 0) AS excess_ratio
FROM days LEFT JOIN around USING (city, reading_date)
"""

HOTSPOT_REGIONS = f"""
WITH RECURSIVE hotspots AS (
    SELECT city, avg(pm2_5) AS avg_pm25 FROM published_readings JOIN {GEOLOCATED_CITIES} USING (city)
    GROUP BY city HAVING {round_to_nine("avg_pm25")} > 60),
links AS (FROM {_NEIGHBOURS} WHERE city_b IN (SELECT city FROM hotspots)),
reach (city, other) AS (
    SELECT city, city FROM hotspots UNION SELECT city, city_b FROM reach JOIN links ON other = city_a)
SELECT *, count(*) OVER region AS region_size, avg(avg_pm25) OVER region AS region_pm25
FROM hotspots JOIN (SELECT city, min(other) AS region_name FROM reach GROUP BY city) USING (city)
WINDOW region AS (PARTITION BY region_name)
"""

AIR_QUALITY_INDEX = f"""
WITH scales (pollutant, listed, span, points) AS (VALUES
    ('pm2_5', 1, 24, [0, 30, 60, 90, 120, 250]), ('pm10', 2, 24, [0, 50, 100, 250, 350, 430]),
    ('nitrogen_dioxide', 3, 24, [0, 40, 80, 180, 280, 400]), ('ozone', 4, 8, [0, 50, 100, 168, 208, 748])),
means AS (
    SELECT *, avg(value) OVER (PARTITION BY city, pollutant ORDER BY hour_start
        RANGE to_hours(span - 1) PRECEDING) AS mean
    FROM {unpivoted(HOURLY_MEANS, "pollutant", POLLUTANTS)} JOIN scales USING (pollutant)),
indices AS (
    SELECT *, [0, 50, 100, 200, 300, 400] AS steps, 1 + len([p FOR p IN points[2:5] IF p < mean]) AS i,
        steps[i] + (steps[i + 1] - steps[i]) * (mean - points[i]) / (points[i + 1] - points[i]) AS own
    FROM means)
SELECT city, hour_start, max(own) AS aqi,
    first(pollutant ORDER BY {round_to_nine("own")} DESC, listed) AS main_pollutant,
    CASE WHEN {round_to_nine("aqi")} <= 50 THEN 'Good' WHEN {round_to_nine("aqi")} <= 100 THEN 'Satisfactory'
        WHEN {round_to_nine("aqi")} <= 200 THEN 'Moderate' WHEN {round_to_nine("aqi")} <= 300 THEN 'Poor'
        WHEN {round_to_nine("aqi")} <= 400 THEN 'Very Poor' ELSE 'Severe' END AS category
FROM indices GROUP BY city, hour_start
"""
