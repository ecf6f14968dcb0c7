"""DuckDB reference queries for the cleaning and publishing jobs."""

from airtally.queries import analyses_sql, dashboard_sql
from airtally.queries.common_sql import (
    CLEAN_ROWS,
    DEDUPED_ROWS,
    MISSING_HOURS,
    TYPED_ROWS,
    VALID_ROWS,
    clamped,
    cleaned,
    render_each,
    without_exact_duplicates,
    interpolated,
    median_filled,
    interpolated_by_position,
    repaired,
)
from airtally.queries.ingestion_sql import LAST_ATTEMPTS, PAIRED_ENTRIES, STAGED_LINES

_STAGES = f"""deduped AS MATERIALIZED {DEDUPED_ROWS},
    bridged AS MATERIALIZED {interpolated("deduped")},
    imputed AS MATERIALIZED {median_filled("bridged")}"""

STANDARDIZED_READINGS = f"""
SELECT * EXCLUDE (spelling), CASE WHEN timestamp IS NULL THEN 'bad_timestamp'
    WHEN city IS NULL THEN 'missing_city' ELSE 'valid' END AS status
FROM {TYPED_ROWS}
"""

CITY_SPELLINGS = f"""
SELECT city, sum(n)::BIGINT AS n_rows, count(*) AS n_spellings,
    first(spelling ORDER BY n DESC, spelling) AS top_spelling,
    city IN (SELECT city FROM locations) AS is_listed
FROM (SELECT city, spelling, count(*) AS n FROM {TYPED_ROWS} WHERE city IS NOT NULL GROUP BY ALL)
GROUP BY city
"""

ALIAS_CHAINS = """
WITH RECURSIVE renames AS (FROM city_aliases WHERE alias <> city),
walks (alias, name, hops) AS (
    SELECT alias, alias, 0 FROM city_aliases
    UNION ALL
    SELECT w.alias, r.city, hops + 1 FROM walks w JOIN renames r ON r.alias = w.name
    WHERE hops <= (SELECT count(*) FROM renames))
SELECT alias, name AS final_city, hops, name IS NULL AS cyclic
FROM city_aliases
LEFT JOIN (FROM walks WHERE name NOT IN (SELECT alias FROM renames)) USING (alias)
"""

DEDUPED_READINGS = (
    f"SELECT city, timestamp, ingest_seq, {render_each('$m')} FROM {DEDUPED_ROWS}"
)

REVISION_HISTORY = f"""
WITH compared AS (
    SELECT *, if(row_number() OVER reading = 1, '', concat_ws(',',
        {render_each("if($m IS DISTINCT FROM lag($m) OVER reading, '$m', NULL)")})) AS changed
    FROM {VALID_ROWS} WINDOW reading AS (PARTITION BY city, timestamp ORDER BY ingest_seq)),
numbered AS (
    SELECT *, 1 + count(nullif(changed, '')) OVER (PARTITION BY city, timestamp ORDER BY ingest_seq)
        AS version_no
    FROM compared)
SELECT city, timestamp, version_no, min(ingest_seq) AS from_seq,
    lead(min(ingest_seq)) OVER (PARTITION BY city, timestamp ORDER BY version_no) AS to_seq,
    count(*) AS n_deliveries, {render_each("min($m) AS $m")}, max(changed) AS changed_measures,
    min(ingest_seq) IN (SELECT ingest_seq FROM {DEDUPED_ROWS}) AS is_kept
FROM numbered GROUP BY city, timestamp, version_no
"""

IMPUTED_READINGS = f"""
WITH {_STAGES}
SELECT city, timestamp, {render_each("i.$m")},
    {render_each("(d.$m IS NULL AND b.$m IS NOT NULL)::INT", separator=" + ")} AS n_interpolated,
    {render_each("(b.$m IS NULL AND i.$m IS NOT NULL)::INT", separator=" + ")} AS n_median
FROM deduped d JOIN bridged b USING (city, timestamp) JOIN imputed i USING (city, timestamp)
"""

REPAIRED_READINGS = f"""
WITH counted AS (
    SELECT *, {render_each("if($m NOT BETWEEN $low AND $high, 1, 0)", separator=" + ")} AS n_clamped,
        (pm2_5 > 0 AND pm10 < pm2_5) IS TRUE AS pm10_raised
    FROM {VALID_ROWS})
FROM {repaired("counted")}
"""

GAPS = f"FROM {MISSING_HOURS}"

RESAMPLED_HOURS = f"""
WITH means AS (
    SELECT city, date_trunc('hour', timestamp) AS hour_start, count(*) AS n,
        {render_each("avg($m) FILTER ($m BETWEEN $low AND $high) AS $m")}
    FROM {DEDUPED_ROWS} GROUP BY ALL),
hours AS (
    SELECT city,
        unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM means GROUP BY city),
padded AS (SELECT *, epoch(hour_start) AS i FROM hours LEFT JOIN means USING (city, hour_start))
FROM {interpolated_by_position("padded", "city, hour_start, coalesce(n, 0) AS n_readings")}
"""

CLEAN_READINGS = f"FROM {CLEAN_ROWS}"

CLEAN_UPLOADED_READINGS = f"""
WITH staged AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY upload_id, line_no) AS ingest_seq, * FROM ({STAGED_LINES}))
FROM {cleaned("staged")}
"""

_MEASURE_COUNTS = """
    ('interpolated', '$m', (SELECT count($m) FROM bridged) - (SELECT count($m) FROM deduped)),
    ('median_filled', '$m', (SELECT count($m) FROM imputed) - (SELECT count($m) FROM bridged)),
    ('clamped', '$m', (SELECT count(*) FROM imputed WHERE round($m, 9) NOT BETWEEN $low AND $high))"""

CLEANING_COUNTS = f"""
WITH {_STAGES}, typed AS MATERIALIZED ({STANDARDIZED_READINGS}),
usable AS (FROM typed WHERE status = 'valid'), versions AS MATERIALIZED {without_exact_duplicates("usable")}
FROM (VALUES
    ('loaded', 'all', (SELECT count(*) FROM typed)),
    ('bad_timestamp', 'all', (SELECT count(*) FROM typed WHERE status = 'bad_timestamp')),
    ('missing_city', 'all', (SELECT count(*) FROM typed WHERE status = 'missing_city')),
    ('exact_duplicates', 'all', (SELECT count(*) FROM usable) - (SELECT count(*) FROM versions)),
    ('key_duplicates', 'all', (SELECT count(*) FROM versions) - (SELECT count(*) FROM deduped)),
    ('pm10_raised', 'all',
        (SELECT count(*) FROM {clamped("imputed")} WHERE round(pm10, 9) < round(pm2_5, 9))),
    ('inserted', 'all', (SELECT count(*) FROM {MISSING_HOURS})),
    ('clean', 'all', (SELECT count(*) FROM {CLEAN_ROWS})),
    {render_each(_MEASURE_COUNTS)}) counts (step, subject, n)
"""

MERGED_HISTORY = f"""
SELECT city, timestamp, {render_each("coalesce(c.$m, p.$m) AS $m")},
    CASE WHEN c.city IS NULL THEN 'kept' WHEN p.city IS NULL THEN 'inserted' ELSE 'replaced' END
        AS merge_action
FROM {CLEAN_ROWS} c FULL JOIN published_readings p USING (city, timestamp)
"""

EXPORTED_TOTALS = f"""
SELECT city, count(*) AS n_rows, min(timestamp) AS start_time, max(timestamp) AS end_time,
    {render_each("sum($m)", separator=" + ")} AS measure_total
FROM published_readings GROUP BY ALL
"""

REFRESHED_OVERVIEW = f"""
WITH extracted AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY run_at, response_id_w, position_no_w, position_no_aq)
        AS ingest_seq, city, time_text AS timestamp, {render_each("$m::VARCHAR AS $m")}
    FROM {PAIRED_ENTRIES}),
published_readings AS MATERIALIZED {cleaned("extracted")}
SELECT city, start_time, end_time, total_hours, avg_pm25, reading_date AS worst_date,
    daily_pm25 AS worst_pm25, coalesce(total_rainy_hours, 0) AS total_rainy_hours
FROM ({analyses_sql.COVERAGE}) JOIN ({analyses_sql.AVG_PM25_BY_CITY}) USING (city)
JOIN ({analyses_sql.WORST_DAY}) USING (city) LEFT JOIN ({analyses_sql.RAINY_HOURS}) USING (city)
"""

FETCHED_SCORECARD = f"""
WITH feed_responses AS MATERIALIZED {LAST_ATTEMPTS},
extracted AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY city, position_no_w, position_no_aq) AS ingest_seq,
        city, time_text AS timestamp, {render_each("$m::VARCHAR AS $m")}
    FROM {PAIRED_ENTRIES}),
published_readings AS MATERIALIZED (
    SELECT * REPLACE (round(precipitation, 9) AS precipitation) FROM {cleaned("extracted")})
FROM ({analyses_sql.CITY_SCORECARD})
JOIN (SELECT city, lat, lon, count(*) AS n_days, max(max_heat_index_c) AS max_heat_index_c
    FROM ({dashboard_sql.DAILY_CITY_FIGURES}) GROUP BY ALL) USING (city)
"""
