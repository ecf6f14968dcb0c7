"""DuckDB reference SQL for the ingestion queries."""

from airtally.queries.common_sql import (
    MISSING_HOURS,
    as_number,
    as_time,
    render_each,
    unpivoted,
    valid,
)
from airtally.schema import POLLUTANTS, READING_COLUMNS, WEATHER_MEASURES

_DOCUMENTS = """(SELECT DISTINCT response_id, run_at, city, feed,
    CASE WHEN json_valid(body) THEN body END AS doc FROM feed_responses)"""

_MEASURE_TYPE_CHECK = """(coalesce(json_type(doc, '$.hourly.$m'), 'NULL') = 'NULL'
    OR json_type(doc, '$.hourly.$m') = 'ARRAY'
    AND json_array_length(doc, '$.hourly.$m') = json_array_length(doc, '$.hourly.time'))"""

_VALIDATED_RESPONSES = f"""(SELECT *,
    coalesce(json_type(doc, '$.hourly.time') = 'ARRAY' AND CASE feed
        WHEN 'weather' THEN {render_each(_MEASURE_TYPE_CHECK, WEATHER_MEASURES, " AND ")}
        WHEN 'air_quality' THEN {render_each(_MEASURE_TYPE_CHECK, POLLUTANTS, " AND ")} END, false) AS usable,
    CASE WHEN json_type(doc, '$.reason') = 'VARCHAR' THEN doc ->> '$.reason' END AS reason,
    response_id = max(response_id) OVER (PARTITION BY run_at, city, feed) AS is_last
    FROM {_DOCUMENTS})"""

_ENTRIES = f"""(SELECT * REPLACE (
        {render_each(f"CASE WHEN feed = 'weather' THEN {as_number('$m')} END AS $m", WEATHER_MEASURES)},
        {render_each(f"CASE WHEN feed = 'air_quality' THEN {as_number('$m')} END AS $m", POLLUTANTS)})
    FROM (SELECT is_last, response_id,
        unnest(range(json_array_length(doc, '$.hourly.time')::BIGINT))::INT AS position_no,
        run_at, city, feed, unnest(doc ->> '$.hourly.time[*]') AS time_text,
        {render_each("unnest(doc ->> '$.hourly.$m[*]') AS $m")}
        FROM {_VALIDATED_RESPONSES} WHERE usable))"""

WEATHER_ENTRIES = f"""(SELECT run_at, city, time_text, response_id, position_no,
    {render_each("$m", WEATHER_MEASURES)} FROM {_ENTRIES} WHERE is_last AND feed = 'weather')"""

PAIRED_ENTRIES = f"""(SELECT run_at, city, time_text,
    w.response_id AS response_id_w, w.position_no AS position_no_w, {render_each("w.$m", WEATHER_MEASURES)},
    a.response_id AS response_id_aq, a.position_no AS position_no_aq, {render_each("a.$m", POLLUTANTS)}
    FROM {WEATHER_ENTRIES} w
    JOIN (FROM {_ENTRIES} WHERE is_last AND feed = 'air_quality') a USING (run_at, city, time_text))"""

_PLAIN_DECIMAL = (
    r"regexp_replace($m::VARCHAR::DECIMAL(38, 30)::VARCHAR, '(\.\d+?)0*\z', '\1') AS $m"
)

FEED_REQUESTS = f"""
SELECT city, feed, endpoint || '?latitude=' || lat || '&longitude=' || lon || '&hourly='
    || coalesce(array_to_string(variables, ','), '') || '&past_days=30' AS url
FROM (SELECT city, {render_each(_PLAIN_DECIMAL, ("lat", "lon"))} FROM locations), feeds
"""

PENDING_REQUESTS = f"""
WITH seen AS (
    SELECT city, feed, count(*) FILTER (in_latest_run) AS attempts,
        bool_or(in_latest_run AND is_last AND usable) AS done,
        max(run_at) FILTER (is_last AND usable) AS last_good_run
    FROM (SELECT *, run_at = max(run_at) OVER () AS in_latest_run FROM {_VALIDATED_RESPONSES})
    GROUP BY ALL)
SELECT city, feed, coalesce(attempts, 0) AS attempts, last_good_run
FROM (SELECT city, unnest(['weather', 'air_quality']) AS feed FROM locations)
LEFT JOIN seen USING (city, feed) WHERE done IS NOT TRUE
"""

REPLAYED_ATTEMPTS = f"""
WITH RECURSIVE replies AS (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY reply_id) AS nth FROM feed_replies),
tried AS (
    SELECT *, 0 AS attempt, NULL::INT AS status, NULL::VARCHAR AS body FROM ({FEED_REQUESTS})
    UNION ALL
    SELECT city, feed, t.url, attempt + 1, r.status, if(r.status IS NULL, NULL, r.body)
    FROM tried t LEFT JOIN replies r ON r.url = t.url AND r.nth = attempt + 1
    WHERE attempt < 3 AND (t.status IS NULL OR t.status = 429 OR t.status >= 500))
SELECT city, feed, url, attempt, status, if(status IS NULL, 'TimeoutError: no reply', NULL) AS error, body
FROM tried WHERE attempt > 0
"""

LAST_ATTEMPTS = f"""(
    SELECT row_number() OVER (ORDER BY city, feed) AS response_id, TIMESTAMP 'epoch' AS run_at, *
    FROM ({REPLAYED_ATTEMPTS}) QUALIFY attempt = max(attempt) OVER (PARTITION BY city, feed))"""

COMPLETED_REQUESTS = f"""
SELECT (SELECT max(run_at) FROM feed_responses) AS run_at, city, feed, url, attempt AS n_attempts,
    status, body, usable
FROM (WITH feed_responses AS MATERIALIZED {LAST_ATTEMPTS}
    SELECT r.*, usable FROM feed_responses r JOIN {_VALIDATED_RESPONSES} USING (response_id))
SEMI JOIN ({PENDING_REQUESTS}) USING (city, feed)
"""

PULL_VERDICTS = f"""
SELECT run_at, city,
    coalesce(any_value(status) FILTER (feed = 'weather'), 'absent') AS weather_status,
    coalesce(any_value(status) FILTER (feed = 'air_quality'), 'absent') AS aq_status,
    weather_status = 'usable' AND aq_status = 'usable' AS accepted,
    any_value(reason) FILTER (feed = 'weather') AS weather_reason,
    any_value(reason) FILTER (feed = 'air_quality') AS aq_reason
FROM (SELECT *, if(usable, 'usable', 'unusable') AS status FROM {_VALIDATED_RESPONSES} WHERE is_last)
GROUP BY run_at, city
"""

HOURLY_ENTRIES = f"SELECT * EXCLUDE (is_last) FROM {_ENTRIES}"

EXTRACTED_READINGS = f"SELECT run_at, city, time_text AS timestamp, {render_each('$m')} FROM {PAIRED_ENTRIES}"

FEED_JOIN_LOSSES = f"""
WITH times AS (
    SELECT run_at, city, time_text, count(*) FILTER (feed = 'weather') AS w,
        count(*) FILTER (feed = 'air_quality') AS a
    FROM {_ENTRIES} WHERE is_last AND time_text IS NOT NULL GROUP BY ALL)
SELECT run_at, city, count(*) FILTER (w > 0 AND a > 0) AS matched_hours,
    count(*) FILTER (a = 0) AS weather_only, count(*) FILTER (w = 0) AS air_only,
    coalesce(sum(w * a), 0)::BIGINT AS joined_rows
FROM ({PULL_VERDICTS}) LEFT JOIN times USING (run_at, city) WHERE accepted GROUP BY ALL
"""

FEED_SCHEMA_DRIFT = f"""
WITH names AS (
    SELECT *, json_keys(doc, '$.hourly') AS sent,
        unnest(list_distinct(json_keys(doc, '$.hourly') || variables)) AS variable_name
    FROM {_DOCUMENTS} JOIN feeds USING (feed) WHERE json_type(doc, '$.hourly') = 'OBJECT'),
units AS (SELECT *, json_extract(doc, '/hourly_units/' || variable_name) AS stated FROM names)
SELECT feed, variable_name,
    CASE WHEN NOT list_contains(sent, variable_name) THEN 'missing'
        WHEN list_contains(variables, variable_name) THEN 'expected' ELSE 'extra' END AS status,
    CASE WHEN json_type(stated) = 'VARCHAR' THEN stated ->> '$' ELSE '' END AS unit,
    count(*) AS n_responses, min(run_at) AS first_run, max(run_at) AS last_run
FROM units WHERE variable_name <> 'time' GROUP BY ALL
"""

FORECAST_ERROR_BY_LEAD = f"""
WITH means AS (
    SELECT run_at, city, {as_time("timestamp")} AS t,
        {render_each("avg($m) FILTER ($m BETWEEN $low AND $high) AS $m")}
    FROM ({EXTRACTED_READINGS}) GROUP BY ALL),
cells AS (FROM {unpivoted("means")} WHERE value IS NOT NULL),
actuals AS (
    SELECT city, t, measure_name, arg_max(value, run_at) AS actual
    FROM cells WHERE t <= run_at GROUP BY ALL)
SELECT measure_name, ceil((epoch_us(t) - epoch_us(run_at)) / 3.6e9)::BIGINT AS lead_hours,
    count(*) AS n, avg(value) AS mean_forecast, avg(actual) AS mean_actual,
    avg(abs(value - actual)) AS mean_abs_error
FROM cells JOIN actuals USING (city, t, measure_name) WHERE t > run_at GROUP BY ALL
"""

_EXPECTED_COLUMNS = str(list(READING_COLUMNS))

_LINES = r"""(
    SELECT upload_id, line_no, line, [
        if(starts_with(field, '"'),
            replace(regexp_replace(field, '^"((?:[^"]|"")*)"?', '\1'), '""', '"'), field)
        FOR field IN regexp_extract_all(',' || line, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1)] AS fields
    FROM (SELECT upload_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM (SELECT upload_id,
            regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS lines
            FROM csv_uploads WHERE content <> '')))"""

_HEADERS = rf"""(
    SELECT *, CASE WHEN len(names) = 0 THEN 'empty' WHEN list_unique(names) < len(names) THEN 'clash'
        WHEN NOT list_has_all(names, ['city', 'timestamp']) THEN 'no_key'
        WHEN names = {_EXPECTED_COLUMNS} THEN 'exact' ELSE 'differs' END AS status
    FROM (SELECT upload_id, file_name, coalesce([
            replace(lower(regexp_replace(field, '^[\t-\r\pZ]+|[\t-\r\pZ]+$', '', 'g')), ' ', '_')
            FOR field IN fields], []) AS names
        FROM csv_uploads LEFT JOIN (FROM {_LINES} WHERE line_no = 1) USING (upload_id)))"""

UPLOAD_HEADER_REPORT = f"""
SELECT upload_id, status,
    coalesce(array_to_string([n FOR n IN {_EXPECTED_COLUMNS} IF NOT list_contains(names, n)], ','), '')
        AS missing_columns,
    coalesce(array_to_string([n FOR n, i IN names
        IF list_position(names, n) = i AND NOT list_contains({_EXPECTED_COLUMNS}, n)], ','), '')
        AS unknown_columns
FROM {_HEADERS}
"""

STAGED_LINES = f"""
SELECT upload_id, line_no,
    {render_each("nullif(fields[list_position(names, '$m')], '') AS $m", READING_COLUMNS)}
FROM {_LINES} JOIN {_HEADERS} USING (upload_id)
WHERE status IN ('exact', 'differs') AND line_no > 1 AND line <> '' AND len(fields) <= len(names)
"""

LOAD_LEDGER = f"""
SELECT upload_id, file_name, accepted,
    count(*) FILTER (accepted AND len(fields) <= len(names)) AS staged_rows,
    count(*) FILTER (accepted AND len(fields) > len(names)) AS rejected_lines
FROM (SELECT *, status IN ('exact', 'differs') AS accepted FROM {_HEADERS})
LEFT JOIN (FROM {_LINES} WHERE line_no > 1 AND line <> '') USING (upload_id) GROUP BY ALL
"""

RECOVERED_READINGS = f"""
SELECT city, timestamp, upload_id, line_no, {render_each("$m")}
FROM {valid(f"({STAGED_LINES})")} JOIN {MISSING_HOURS} USING (city, timestamp)
QUALIFY row_number() OVER (PARTITION BY city, timestamp ORDER BY upload_id DESC, line_no DESC) = 1
"""
