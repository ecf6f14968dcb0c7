"""DuckDB reference queries for the ten analyses and the city scorecard."""

from airtally.queries.common_sql import DAILY_MEANS, round_to_nine, round_to_two

_AVG_PM25 = f"{round_to_two('avg(pm2_5)')} AS avg_pm25"

AVG_PM25_BY_CITY = f"SELECT city, {_AVG_PM25} FROM published_readings GROUP BY ALL"

WEEKDAY_VS_WEEKEND = f"""
SELECT city, if(isodow(timestamp) > 5, 'Weekend', 'Weekday') AS day_type, {_AVG_PM25}
FROM published_readings GROUP BY ALL
"""

DAY_VS_NIGHT = f"""
SELECT city,
    if(hour(timestamp) IN range(6, 19), 'Daytime (6 AM - 6 PM)', 'Nighttime (6 PM - 6 AM)')
        AS time_of_day,
    {_AVG_PM25}
FROM published_readings GROUP BY ALL
"""

TEMPERATURE_EXTREMES = """
SELECT city, max(temperature_2m) AS max_temp, min(temperature_2m) AS min_temp
FROM published_readings GROUP BY ALL
"""

RUSH_HOUR_PROFILE = f"""
WITH periods (time_period, hours) AS (VALUES
    ('1. Morning Rush (7-10 AM)', [7, 8, 9, 10]),
    ('2. Evening Rush (5-9 PM)', [17, 18, 19, 20, 21]),
    ('3. Late Night', [22, 23, 0, 1, 2, 3, 4]),
    ('4. Midday / Off-Peak', [5, 6, 11, 12, 13, 14, 15, 16]))
SELECT city, time_period, {_AVG_PM25}, {round_to_two("avg(temperature_2m)")} AS avg_temperature,
    {round_to_two("avg(relative_humidity_2m)")} AS avg_humidity,
    {round_to_two("avg(nitrogen_dioxide)")} AS avg_no2
FROM published_readings JOIN periods ON list_contains(hours, hour(timestamp)) GROUP BY ALL
"""

VOLATILITY_RANKING = f"""
SELECT city, {round_to_two("avg(pm10)")} AS avg_pm10, {round_to_two("stddev_pop(pm10)")} AS pm10_volatility,
    {round_to_two("avg(temperature_2m)")} AS avg_temperature,
    {round_to_two("stddev_pop(temperature_2m)")} AS temp_volatility,
    {round_to_two("avg(relative_humidity_2m)")} AS avg_humidity,
    {round_to_two("stddev_pop(relative_humidity_2m)")} AS humidity_volatility,
    {round_to_two("avg(nitrogen_dioxide)")} AS avg_no2,
    {round_to_two("stddev_pop(nitrogen_dioxide)")} AS no2_volatility
FROM published_readings GROUP BY ALL
"""

COVERAGE = """
SELECT city, min(timestamp) AS start_time, max(timestamp) AS end_time, count(*) AS total_hours
FROM published_readings GROUP BY ALL
"""

RAINY_HOURS = """
SELECT city, count(*) FILTER (precipitation > 0) AS total_rainy_hours
FROM published_readings GROUP BY city HAVING total_rainy_hours > 0
"""

RAIN_INTENSITY = """
SELECT city, count(*) FILTER (precipitation > 0 AND precipitation <= 1) AS light_drizzle_hours,
    count(*) FILTER (precipitation > 1) AS heavy_rain_hours
FROM published_readings GROUP BY ALL
"""

WORST_DAY = f"""
SELECT DISTINCT ON (city) city, reading_date, {round_to_two("pm2_5")} AS daily_pm25
FROM {DAILY_MEANS} ORDER BY city, {round_to_nine("pm2_5")} DESC, reading_date
"""

CITY_SCORECARD = f"""
WITH weeks AS ({WEEKDAY_VS_WEEKEND}), days AS ({DAY_VS_NIGHT}), periods AS ({RUSH_HOUR_PROFILE})
SELECT city, avg_pm25,
    (SELECT avg_pm25 FROM weeks w WHERE w.city = c.city AND day_type = 'Weekday') AS weekday_pm25,
    (SELECT avg_pm25 FROM weeks w WHERE w.city = c.city AND day_type = 'Weekend') AS weekend_pm25,
    (SELECT avg_pm25 FROM days d WHERE d.city = c.city AND time_of_day LIKE 'Day%') AS day_pm25,
    (SELECT avg_pm25 FROM days d WHERE d.city = c.city AND time_of_day LIKE 'Night%') AS night_pm25,
    max_temp, min_temp,
    (SELECT first(time_period ORDER BY avg_pm25 DESC, time_period) FROM periods p
        WHERE p.city = c.city) AS worst_period,
    pm10_volatility, total_hours, coalesce(total_rainy_hours, 0) AS total_rainy_hours,
    heavy_rain_hours, reading_date AS worst_date, daily_pm25 AS worst_pm25
FROM ({AVG_PM25_BY_CITY}) c JOIN ({TEMPERATURE_EXTREMES}) USING (city)
JOIN ({VOLATILITY_RANKING}) USING (city) JOIN ({COVERAGE}) USING (city)
JOIN ({RAIN_INTENSITY}) USING (city) JOIN ({WORST_DAY}) USING (city)
LEFT JOIN ({RAINY_HOURS}) USING (city)
"""
