"""Parsing of stored feed responses into hourly rows.

A response body contains parallel arrays under ``hourly``: ``time`` and one per measure. A pull is the
pair of requests for one city in one run, and is accepted only if both responses are usable.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from airtally.functions.sql import aggregate, derive, derive_once, let, literal, project
from airtally.functions.text import finite_or_null, parse_number
from airtally.operators.dedup import dedup_keep_last
from airtally.schema import FEED_MEASURES, MEASURES

PULL_KEY = ("run_at", "city")
REQUEST_KEY = (*PULL_KEY, "feed")

_SUFFIXES = {"weather": "w", "air_quality": "aq"}
_ENVELOPE = f"envelope_{uuid.uuid4().hex}"
_STRICT_JSON = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'misfit')"""


def filter_known_feeds(responses: DataFrame) -> DataFrame:
    """Keep only responses from the weather and air-quality feeds."""
    return responses.filter(f"feed IN ({', '.join(map(literal, FEED_MEASURES))})")


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Drop duplicate responses, since the same attempt may have been saved more than once."""
    return responses.dropDuplicates([*PULL_KEY, "response_id"])


def latest_responses(responses: DataFrame, **figures: str) -> DataFrame:
    """Return the latest attempt for each request, which supersedes all earlier attempts."""
    return dedup_keep_last(responses, REQUEST_KEY, "response_id", **figures)


def parse_body_expr(fields_ddl: str, body: str = "body") -> str:
    """Build a SQL expression that parses a JSON body into ``content``, a struct of the given fields.

    ``is_object`` is true for a single well-formed JSON object, and ``fits`` if no field has a type
    mismatch. The parser ignores trailing text, so the body is wrapped in a two-element array that ends
    with a sentinel. The envelope key is random, so a body cannot close the envelope and forge another.
    """
    schema = (
        f"{_ENVELOPE} ARRAY<STRUCT<{fields_ddl}, {_ENVELOPE}: BOOLEAN>>, misfit STRING"
    )
    wrapped = f"""concat('{{"{_ENVELOPE}":[', {body}, ',{{"{_ENVELOPE}":true}}]}}')"""
    content, sentinel = (f"get(json.{_ENVELOPE}, {index})" for index in (0, 1))
    well_formed = f"(json.misfit IS NULL OR json_object_keys({body}) IS NOT NULL)"
    is_object = (
        f"{content} IS NOT NULL AND {sentinel}.{_ENVELOPE} IS TRUE AND {well_formed}"
    )
    return let(
        "json",
        f"from_json({wrapped}, '{schema}', {_STRICT_JSON})",
        f"struct({content} AS content, {is_object} AS is_object, json.misfit IS NULL AS fits)",
    )


def json_string(variant: str) -> str:
    """Build a SQL expression that extracts a string from a variant, or null for any other type."""
    return f"IF(schema_of_variant({variant}) = 'STRING', string({variant}), NULL)"


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each body, adding the ``usable`` flag, the ``reason``, and the time and measure arrays.

    A body is usable if it has a time array and each feed measure that is present matches it in length
    and shape. Malformed bodies never raise an error.
    """
    parsed = responses
    for feed in FEED_MEASURES:
        parsed = derive_once(
            parsed,
            feed,
            f"IF(feed = {literal(feed)}, {_parse_feed_expr(feed, 'body')}, NULL)",
        )
    return project(
        parsed,
        *responses.columns,
        usable="coalesce(weather.usable, air_quality.usable, false)",
        reason="coalesce(weather.reason, air_quality.reason)",
        time="coalesce(weather.hourly.time, air_quality.hourly.time)",
        **{
            name: f"{feed}.hourly.{name}"
            for feed, measures in FEED_MEASURES.items()
            for name in measures
        },
    )


def parse_pulls(responses: DataFrame) -> DataFrame:
    """Return one row per pull, with each feed's latest response parsed and an ``accepted`` flag.

    This is the only shuffle in an extraction, and it runs before bodies are exploded into hourly rows.
    """
    aggs = {}
    for feed, suffix in _SUFFIXES.items():
        attempt_id = f"IF(feed = {literal(feed)}, response_id, NULL)"
        aggs |= {
            f"response_id_{suffix}": f"max({attempt_id})",
            f"body_{suffix}": f"max_by(body, {attempt_id})",
        }
    pulls = aggregate(responses, *PULL_KEY, **aggs)
    for feed, suffix in _SUFFIXES.items():
        pulls = derive_once(pulls, feed, _parse_feed_expr(feed, f"body_{suffix}")).drop(
            f"body_{suffix}"
        )
    return derive(pulls, accepted="weather.usable AND air_quality.usable")


def get_pull_statuses(pulls: DataFrame) -> DataFrame:
    """Return the per-feed status and reason, and the ``accepted`` flag, for each parsed pull."""

    def status_expr(feed: str) -> str:
        is_absent = f"response_id_{_SUFFIXES[feed]} IS NULL"
        return f"CASE WHEN {is_absent} THEN 'absent' WHEN {feed}.usable THEN 'usable' ELSE 'unusable' END"

    return project(
        pulls,
        *PULL_KEY,
        weather_status=status_expr("weather"),
        aq_status=status_expr("air_quality"),
        accepted="accepted",
        weather_reason="weather.reason",
        aq_reason="air_quality.reason",
    )


def flatten_hourly(parsed: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Explode each usable response into one row per array position, with numeric measures."""
    usable = derive(
        parsed.filter("usable"), **{m: f"coalesce({m}, array())" for m in measures}
    )
    explode_expr = (
        f"posexplode(arrays_zip(time, {', '.join(measures)})) AS (position_no, entry)"
    )
    return project(
        usable.selectExpr("response_id", *REQUEST_KEY, explode_expr),
        "response_id",
        "position_no",
        *REQUEST_KEY,
        time_text="entry.time",
        **{name: finite_or_null(f"entry.{name}") for name in measures},
    )


def feed_entries(parsed: DataFrame, feed: str) -> DataFrame:
    """Return the hourly rows of one feed, with only that feed's measures."""
    return flatten_hourly(
        parsed.filter(f"feed = {literal(feed)}"), FEED_MEASURES[feed]
    ).drop("feed")


def join_feeds(pulls: DataFrame) -> DataFrame:
    """Inner-join the two feeds of each accepted pull on the time string, ordered by array positions.

    Unmatched times are dropped and duplicate times fan out. The join runs on the arrays within each
    pull's row, so hourly rows are generated once and never shuffled.
    """
    array_exprs = {}
    output_exprs = {"time_text": "time_w[position_no_w]"}
    for feed, suffix in _SUFFIXES.items():
        array_exprs[f"time_{suffix}"] = f"{feed}.hourly.time"
        output_exprs |= {
            name: name for name in (f"response_id_{suffix}", f"position_no_{suffix}")
        }
        for name in FEED_MEASURES[feed]:
            array_exprs[name] = f"{feed}.hourly.{name}"
            output_exprs[name] = finite_or_null(f"get({name}, position_no_{suffix})")
    accepted = derive(pulls.filter("accepted"), **array_exprs).drop(*FEED_MEASURES)
    matched = derive_once(accepted, "pairs", matching_positions("time_w", "time_aq"))
    return project(matched.selectExpr("*", "inline(pairs)"), *PULL_KEY, **output_exprs)


def to_raw_readings(entries: DataFrame) -> DataFrame:
    """Convert hourly rows to the raw layout, starting with run, city and ``time_text`` as ``timestamp``."""
    other_columns = [
        name for name in entries.columns if name not in (*PULL_KEY, "time_text")
    ]
    return entries.selectExpr(*PULL_KEY, "time_text AS timestamp", *other_columns)


def extract_readings(pulls: DataFrame) -> DataFrame:
    """Extract raw readings from the accepted pulls."""
    return to_raw_readings(
        join_feeds(pulls).selectExpr(*PULL_KEY, "time_text", *MEASURES)
    )


def ingest(responses: DataFrame) -> DataFrame:
    """Extract raw readings from stored responses, without deduplicating, imputing or clamping them."""
    return extract_readings(parse_pulls(responses))


def _parse_feed_expr(feed: str, body: str) -> str:
    """Build a SQL expression that parses a feed's body into ``usable``, ``reason`` and ``hourly``.

    Nearly all bodies contain plain numbers. Only those that do not are parsed again, as strings.
    """
    hourly = "answer.content.hourly"
    measures = FEED_MEASURES[feed]
    lengths_match = " AND ".join(
        f"({hourly}.{name} IS NULL OR size({hourly}.{name}) = size({hourly}.time))"
        for name in measures
    )

    def parse_as(dtype: str) -> str:
        fields_ddl = ", ".join(f"{name}: ARRAY<{dtype}>" for name in measures)
        return parse_body_expr(
            f"hourly: STRUCT<time: ARRAY<STRING>, {fields_ddl}>, reason: VARIANT", body
        )

    def result_expr(to_numeric: Callable[[str], str]) -> str:
        arrays = ", ".join(
            f"{to_numeric(f'{hourly}.{name}')} AS {name}" for name in measures
        )
        return f"""struct(
            answer.is_object AND answer.fits AND {hourly}.time IS NOT NULL AND {lengths_match} AS usable,
            IF(answer.is_object, {json_string("answer.content.reason")}, NULL) AS reason,
            struct({hourly}.time AS time, {arrays}) AS hourly)"""

    fallback = result_expr(
        lambda array_expr: f"transform({array_expr}, text -> {parse_number('text')})"
    )
    result = f"IF(answer.fits, {result_expr(str)}, {let('answer', parse_as('STRING'), fallback)})"
    return let("answer", parse_as("DOUBLE"), result)


def matching_positions(weather_times: str, aq_times: str) -> str:
    """Build a SQL expression for the index pairs at which the two feeds' time arrays match.

    The fast path covers the common case of identical arrays of distinct times. Otherwise a sort-merge
    join emits the cross product of the feeds' entries within each group of equal times.
    """
    format_pair = "struct({} AS position_no_w, {} AS position_no_aq)".format
    tagged_entries = ", ".join(
        f"transform({times}, (t, i) -> struct(t AS time, {times == aq_times} AS is_air, i AS position))"
        for times in (weather_times, aq_times)
    )
    starts = "filter(transform(entries, (e, i) -> i), i -> NOT entries[i].time <=> get(entries, i - 1).time)"
    group = "slice(entries, i + 1, coalesce(get(starts, k + 1), size(entries)) - i)"
    group_pairs = f"""flatten(transform(filter(run, e -> NOT e.is_air),
        w -> transform(filter(run, e -> e.is_air), a -> {format_pair("w.position", "a.position")})))"""
    merged = let(
        "entries",
        f"sort_array(concat({tagged_entries}))",
        let(
            "starts",
            starts,
            f"flatten(transform(transform(starts, (i, k) -> {group}), run -> {group_pairs}))",
        ),
    )
    is_aligned = f"{weather_times} = {aq_times} AND size(array_except({aq_times}, array(NULL))) = size({aq_times})"
    return f"IF({is_aligned}, transform({aq_times}, (t, i) -> {format_pair('i', 'i')}), sort_array({merged}))"
