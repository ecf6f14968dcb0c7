"""SQL fragments shared by the DuckDB reference queries.

These queries favour readability over scalability, using windows over entire cities and all-pairs joins.
They reuse none of the Spark expressions, so they provide an independent check of the results.
"""

from collections.abc import Iterable

from airtally.schema import MEASURES, POLLUTANTS

_LOWER_BOUNDS = {"temperature_2m": -10, "surface_pressure": 850}
_UPPER_BOUNDS = {
    "temperature_2m": 55,
    "relative_humidity_2m": 100,
    "surface_pressure": 1085,
}


def render_each(
    template: str, measures: Iterable[str] = MEASURES, separator: str = ", "
) -> str:
    """Render the template per measure, with ``$m`` as its name and ``$low`` and ``$high`` as its bounds."""
    return separator.join(
        template.replace("$m", measure)
        .replace("$low", str(_LOWER_BOUNDS.get(measure, 0)))
        .replace("$high", str(_UPPER_BOUNDS.get(measure, "'inf'::DOUBLE")))
        for measure in measures
    )


def round_to_nine(expr: str) -> str:
    """Round an expression to nine decimal places."""
    return f"CAST({expr} AS DECIMAL(38, 9))"


def round_to_two(expr: str) -> str:
    """Round an expression to nine decimal places and then to two."""
    return f"CAST(round({round_to_nine(expr)}, 2) AS DOUBLE)"


def as_number(expr: str) -> str:
    """Parse a decimal string as a double, returning null if it is malformed or not finite."""
    pattern = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
    number = f"TRY_CAST({expr} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, {pattern}) AND isfinite({number}) THEN {number} END"


def as_time(expr: str) -> str:
    """Parse a string as a timestamp without time zone, returning null if it is invalid."""
    pattern = r"'\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?'"
    is_timestamp = f"regexp_full_match({expr}, {pattern}) AND {expr} NOT LIKE '0000%'"
    return f"CASE WHEN {is_timestamp} THEN TRY_CAST({expr} AS TIMESTAMP) END"


def as_normalized_name(expr: str) -> str:
    """Trim a name, collapse its whitespace and title-case it by character, returning null if blank."""
    trimmed = rf"trim(regexp_replace({expr}, '[\t-\r\x{{85}}\pZ]+', ' ', 'g'))"
    prev_is_cased = (
        rf"i > 1 AND regexp_matches({trimmed}[i - 1], '[\p{{Lu}}\p{{Ll}}\p{{Lt}}]')"
    )
    char_expr = f"CASE WHEN {prev_is_cased} THEN lower({trimmed}[i]) ELSE upper({trimmed}[i]) END"
    return f"nullif(array_to_string([{char_expr} FOR i IN range(1, length({trimmed}) + 1)], ''), '')"


def standardized(source: str) -> str:
    """Normalize cities and parse timestamps and measures, keeping the raw city name as ``spelling``."""
    return f"""(
        WITH source AS (FROM {source}),
        names AS (SELECT city, {as_normalized_name("city")} AS tidy FROM source GROUP BY city)
        SELECT s.* REPLACE (
                coalesce(a.city, n.tidy) AS city, {as_time("s.timestamp")} AS timestamp,
                {render_each(as_number("s.$m") + " AS $m")}),
            s.city AS spelling
        FROM source s LEFT JOIN names n ON n.city = s.city
        LEFT JOIN city_aliases a ON a.alias = n.tidy)"""


def valid(source: str) -> str:
    """Select the standardized rows with a non-null city and timestamp."""
    return f"""(SELECT * EXCLUDE (spelling) FROM {standardized(source)}
        WHERE city IS NOT NULL AND timestamp IS NOT NULL)"""


def without_exact_duplicates(relation: str) -> str:
    """Drop exact duplicates, keeping the first ingested row."""
    return f"""(FROM {relation} QUALIFY ingest_seq = min(ingest_seq)
        OVER (PARTITION BY city, timestamp, {render_each("$m")}))"""


def last_per_key(relation: str) -> str:
    """Keep the last ingested row per city and timestamp."""
    return f"(FROM {relation} QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY city, timestamp))"


def interpolated_by_position(relation: str, passthrough_columns: str) -> str:
    """Linearly interpolate nulls within each city, using the input's position column ``i``."""
    v0 = "last_value($m IGNORE NULLS) OVER back"
    v1 = "last_value($m IGNORE NULLS) OVER ahead"
    i0 = "max(CASE WHEN $m IS NOT NULL THEN i END) OVER back"
    i1 = "min(CASE WHEN $m IS NOT NULL THEN i END) OVER ahead"
    fill_template = f"coalesce($m, {v0} + ({v1} - {v0}) * (i - {i0}) / ({i1} - {i0}), {v0}, {v1}) AS $m"
    return f"""(SELECT {passthrough_columns}, {render_each(fill_template)} FROM {relation}
        WINDOW back AS (PARTITION BY city ORDER BY i), ahead AS (PARTITION BY city ORDER BY i DESC))"""


def interpolated(relation: str) -> str:
    """Interpolate nulls by row position within each city."""
    numbered = f"(SELECT *, row_number() OVER (PARTITION BY city ORDER BY timestamp) AS i FROM {relation})"
    return interpolated_by_position(numbered, "city, timestamp")


def median_filled(relation: str) -> str:
    """Impute nulls with each measure's global median."""
    return f"(SELECT * REPLACE ({render_each('coalesce($m, median($m) OVER ()) AS $m')}) FROM {relation})"


def clamped(relation: str, measures: Iterable[str] = MEASURES) -> str:
    """Clamp each measure to its valid physical range."""
    clamp_template = (
        "CASE WHEN $m < $low THEN $low WHEN $m > $high THEN $high ELSE $m END AS $m"
    )
    return (
        f"(SELECT * REPLACE ({render_each(clamp_template, measures)}) FROM {relation})"
    )


def repaired(relation: str) -> str:
    """Clamp the measures, then raise PM10 to at least PM2.5."""
    return f"(SELECT * REPLACE (if(pm10 < pm2_5, pm2_5, pm10) AS pm10) FROM {clamped(relation)})"


def hourly_grid(relation: str) -> str:
    """Generate timestamps at one-hour intervals from each city's first reading to its last."""
    hours = "generate_series(min(timestamp), max(timestamp), INTERVAL 1 HOUR)"
    return f"(SELECT city, unnest({hours}) AS timestamp FROM {relation} GROUP BY city)"


def cleaned(source: str) -> str:
    """Apply all cleaning steps to a table of raw string columns."""
    imputed = median_filled(
        interpolated(last_per_key(without_exact_duplicates(valid(source))))
    )
    padded = f"(FROM fixed FULL JOIN {hourly_grid('fixed')} USING (city, timestamp))"
    return (
        f"(WITH fixed AS MATERIALIZED {repaired(imputed)} FROM {interpolated(padded)})"
    )


def with_heat_index(relation: str) -> str:
    """Add the heat index and heat-stress tier columns."""
    return with_heat_stress_tier(
        f"""(SELECT * EXCLUDE (t, r, simple, fitted), (CASE
            WHEN (simple + t) / 2 < 80 THEN simple
            WHEN r < 13 AND t BETWEEN 80 AND 112
                THEN fitted - (13 - r) / 4 * sqrt((17 - abs(t - 95)) / 17)
            WHEN r > 85 AND t BETWEEN 80 AND 87 THEN fitted + (r - 85) / 10 * (87 - t) / 5
            ELSE fitted END - 32) / 1.8 AS heat_index_c
        FROM (SELECT *, 1.8 * temperature_2m + 32 AS t, relative_humidity_2m AS r,
            0.5 * (t + 61 + 1.2 * (t - 68) + 0.094 * r) AS simple,
            -42.379 + 2.04901523 * t + 10.14333127 * r - 0.22475541 * t * r - 0.00683783 * t ^ 2
                - 0.05481717 * r ^ 2 + 0.00122874 * t ^ 2 * r + 0.00085282 * t * r ^ 2
                - 0.00000199 * t ^ 2 * r ^ 2 AS fitted
            FROM {relation}))""",
        "heat_index_c",
    )


def with_heat_stress_tier(relation: str, heat_index: str) -> str:
    """Add the heat-stress tier for the given heat index column."""
    tier_order = f"""CASE WHEN {heat_index} < 27 THEN 1 WHEN {heat_index} < 32 THEN 2 WHEN {heat_index} < 41 THEN 3
        WHEN {heat_index} < 54 THEN 4 WHEN {heat_index} >= 54 THEN 5 END"""
    return f"(SELECT *, {TIER_NAMES}[{tier_order}] AS heat_stress, {tier_order} AS heat_stress_order FROM {relation})"


def unpivoted(
    relation: str, name_column: str = "measure_name", measures: Iterable[str] = MEASURES
) -> str:
    """Unpivot to one row per measure with its name and ``value``, including nulls."""
    return f"(FROM {relation} UNPIVOT INCLUDE NULLS (value FOR {name_column} IN ({render_each('$m', measures)})))"


TIER_NAMES = "['Normal', 'Caution', 'Extreme Caution', 'Danger', 'Extreme Danger']"

TYPED_ROWS = standardized("raw_readings")
VALID_ROWS = valid("raw_readings")
DEDUPED_ROWS = last_per_key(without_exact_duplicates(VALID_ROWS))
INTERPOLATED_ROWS = interpolated(DEDUPED_ROWS)
IMPUTED_ROWS = median_filled(INTERPOLATED_ROWS)
CLEAN_ROWS = cleaned("raw_readings")
MISSING_HOURS = (
    f"(FROM {hourly_grid(VALID_ROWS)} EXCEPT SELECT city, timestamp FROM {VALID_ROWS})"
)

GEOLOCATED_CITIES = (
    "(SELECT city, lat, lon FROM locations WHERE abs(lat) <= 90 AND abs(lon) <= 180)"
)
POLLUTANT_VALUES = unpivoted("published_readings", "pollutant", POLLUTANTS)
HOURLY_MEANS = f"""(SELECT city, date_trunc('hour', timestamp) AS hour_start, {render_each("avg($m) AS $m")}
    FROM published_readings GROUP BY ALL)"""
DAILY_MEANS = f"""(SELECT city, timestamp::DATE AS reading_date, {render_each("avg($m) AS $m")}
    FROM published_readings GROUP BY ALL)"""
