"""DuckDB reference SQL for the data-quality reports."""

from airtally.queries.common_sql import (
    DEDUPED_ROWS,
    IMPUTED_ROWS,
    MISSING_HOURS,
    VALID_ROWS,
    as_number,
    render_each,
    hourly_grid,
    unpivoted,
)
from airtally.schema import READING_COLUMNS

STATISTICS = """avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
    quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
    max(x) AS max_value"""

RAW_PROFILE = f"""
SELECT column_name, count(*) AS n_rows, count(value) AS non_null,
    CASE WHEN is_measure THEN count(x) END AS n_numbers, {STATISTICS}
FROM (SELECT *, column_name NOT IN ('city', 'timestamp') AS is_measure,
        CASE WHEN is_measure THEN {as_number("value")} END AS x
    FROM {unpivoted("raw_readings", "column_name", READING_COLUMNS)})
GROUP BY column_name, is_measure
"""

_TABLE_CHECKS = f"""
    ('$m', 'columns',
        (SELECT (list(column_name) <> {list(READING_COLUMNS)})::BIGINT FROM (DESCRIBE $m))),
    ('$m', 'no_nulls',
        (SELECT {render_each("count(*) - count($m)", READING_COLUMNS, " + ")} FROM $m)),
    ('$m', 'unique_key',
        (SELECT count(*) FROM $m) - (SELECT count(*) FROM (SELECT DISTINCT city, timestamp FROM $m)))"""

PUBLISHING_CHECKS = f"""
SELECT *, violations = 0 AS passed
FROM (VALUES {render_each(_TABLE_CHECKS, ("published_readings", "raw_readings"))})
    checks (table_name, check_name, violations)
"""

_RUNS_OF_EQUAL_VALUES = f"""(
    SELECT city, measure_name, min(timestamp) AS start_time, max(timestamp) AS end_time,
        count(*) AS n_readings, value
    FROM (SELECT *, row_number() OVER (PARTITION BY city, measure_name ORDER BY timestamp)
            - row_number() OVER (PARTITION BY city, measure_name, value ORDER BY timestamp) AS run
        FROM {unpivoted(DEDUPED_ROWS)})
    GROUP BY city, measure_name, value, run)"""

NULL_COUNTS = f"""
SELECT city, measure_name, sum(n_readings)::BIGINT AS n_rows,
    (sum(n_readings) FILTER (value IS NULL))::BIGINT AS n_null,
    max(n_readings) FILTER (value IS NULL) AS longest_null_run
FROM {_RUNS_OF_EQUAL_VALUES} GROUP BY ALL HAVING n_null > 0
"""

DUPLICATE_COUNTS = f"""
SELECT city, sum(n)::BIGINT AS n_rows, count(*) AS n_keys,
    (sum(n) - sum(versions))::BIGINT AS exact_dupes, (sum(versions) - count(*))::BIGINT AS key_dupes,
    count(*) FILTER (versions > 1) AS conflicting_keys
FROM (SELECT city, timestamp, count(*) AS n, count(DISTINCT [{render_each("$m")}]) AS versions
    FROM {VALID_ROWS} GROUP BY ALL)
GROUP BY city
"""

RANGE_VIOLATIONS = f"""
SELECT city, check_name, count(*) AS n_bad, min(timestamp) AS first_time, max(timestamp) AS last_time
FROM (SELECT city, timestamp, unnest([
        {render_each("CASE WHEN round($m, 9) NOT BETWEEN $low AND $high THEN '$m' END")},
        CASE WHEN round(pm2_5, 9) > 0 AND round(pm10, 9) < round(pm2_5, 9)
            THEN 'pm10_below_pm2_5' END]) AS check_name
    FROM {IMPUTED_ROWS})
WHERE check_name IS NOT NULL GROUP BY ALL
"""

GAP_SUMMARY = f"""
WITH outages AS (
    SELECT city, count(*) AS n, min(timestamp) AS start
    FROM (SELECT *,
        timestamp - to_hours(row_number() OVER (PARTITION BY city ORDER BY timestamp)) AS outage
        FROM {MISSING_HOURS})
    GROUP BY city, outage)
SELECT city, expected_hours, sum(n)::BIGINT AS missing_hours, count(*) AS n_outages,
    max(n) AS longest_outage_hours, first(start ORDER BY n DESC, start) AS longest_outage_start
FROM outages
JOIN (SELECT city, count(*) AS expected_hours FROM {hourly_grid(VALID_ROWS)} GROUP BY city) USING (city)
GROUP BY ALL
"""

STUCK_SENSOR_RUNS = f"""
SELECT * RENAME (value AS stuck_value) FROM {_RUNS_OF_EQUAL_VALUES}
WHERE value IS NOT NULL AND n_readings >= 6 AND measure_name <> 'precipitation'
"""

LATE_ARRIVALS = f"""
SELECT city, count(*) AS n_rows, count(*) FILTER (delay > 0) AS n_late,
    count(*) FILTER (delay > 24) AS n_over_24h, max(delay) AS max_delay_hours
FROM (SELECT city, (max(epoch_us(timestamp)) OVER (PARTITION BY city ORDER BY ingest_seq)
    - epoch_us(timestamp)) / 3.6e9 AS delay FROM {VALID_ROWS})
GROUP BY city
"""

_IN_RANGE_MEANS = f"""(SELECT city, (epoch(date_trunc('hour', timestamp)) / 3600)::BIGINT AS hour,
    {render_each("avg($m) FILTER ($m BETWEEN $low AND $high) AS $m")} FROM {DEDUPED_ROWS} GROUP BY ALL)"""

INTERPOLATION_ERRORS = f"""
WITH means AS MATERIALIZED (FROM {unpivoted(_IN_RANGE_MEANS)} WHERE value IS NOT NULL),
trials AS (
    SELECT *, last(value) OVER ahead AS last_value
    FROM (SELECT *, unnest([1, 3, 6, 12, 24]) AS gap_hours FROM means)
    WINDOW ahead AS (PARTITION BY city, measure_name, gap_hours ORDER BY hour
        RANGE BETWEEN CURRENT ROW AND gap_hours + 1 FOLLOWING)
    QUALIFY count(*) OVER ahead = gap_hours + 2),
errors AS (
    SELECT t.measure_name, gap_hours,
        t.value + (last_value - t.value) * step / (gap_hours + 1) - m.value AS error
    FROM (SELECT *, unnest(range(1, gap_hours + 1)) AS step FROM trials) t
    JOIN means m ON (m.city, m.measure_name, m.hour) = (t.city, t.measure_name, t.hour + step))
SELECT measure_name, gap_hours, count(*) // gap_hours AS n_trials, avg(abs(error)) AS mean_abs_error,
    sqrt(avg(error ^ 2)) AS rmse, max(abs(error)) AS max_abs_error
FROM errors GROUP BY measure_name, gap_hours
"""
