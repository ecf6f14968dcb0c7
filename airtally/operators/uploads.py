"""Parsing of uploaded CSV files, each stored as one row of text and read using its own header.

Lines end in LF or CRLF and a leading byte order mark is ignored. Fields may be double-quoted, with
``""`` escaping a quote. Multiline fields are not supported, so an unclosed quote ends with its line.
"""

from pyspark.sql import DataFrame

from airtally.functions.sql import (
    aggregate,
    array,
    derive,
    derive_once,
    literal,
    project,
)
from airtally.functions.text import normalise_header
from airtally.schema import READING_COLUMNS

_EXPECTED_COLUMNS = array(map(literal, READING_COLUMNS))
_ACCEPTED = "status IN ('exact', 'differs')"
_INSIDE_QUOTES = '[^"]*+(?:""[^"]*+)*+'


def read_headers(uploads: DataFrame) -> DataFrame:
    """Add each file's normalized column ``names`` and its header validation ``status``."""
    header_line = r"regexp_extract(content, r'\A\x{FEFF}?([^\n]*?)(?:\r?\n|\z)')"
    names_expr = (
        f"transform({_fields(header_line)}, name -> {normalise_header('name')})"
    )
    return derive(
        derive_once(uploads, "names", f"IF(content <> '', {names_expr}, array())"),
        status=f"""CASE
            WHEN size(names) = 0 THEN 'empty'
            WHEN size(array_distinct(names)) < size(names) THEN 'clash'
            WHEN NOT (array_contains(names, 'city') AND array_contains(names, 'timestamp'))
                THEN 'no_key'
            WHEN names = {_EXPECTED_COLUMNS} THEN 'exact'
            ELSE 'differs' END""",
    )


def header_report(uploads: DataFrame) -> DataFrame:
    """Report each file's header status, missing columns and unknown columns."""
    return project(
        read_headers(uploads),
        "upload_id",
        "status",
        missing_columns=f"array_join(array_except({_EXPECTED_COLUMNS}, names), ',')",
        unknown_columns=f"array_join(array_except(names, {_EXPECTED_COLUMNS}), ',')",
    )


def stage_uploads(uploads: DataFrame) -> DataFrame:
    """Parse accepted files into string columns matched by header name. Empty fields become null."""
    lines = _with_fields(_data_lines(uploads)).filter("NOT too_long")
    field_exprs = {
        name: f"nullif(get(fields, places[{i}]), '')"
        for i, name in enumerate(READING_COLUMNS)
    }
    return project(lines, "upload_id", "line_no", **field_exprs)


def rejected_uploads(uploads: DataFrame) -> DataFrame:
    """Return rejected files and lines with their ``reason`` and ``text``. Files have a null ``line_no``.

    Only the few lines with enough commas to exceed the header's field count are split into fields.
    """
    bad_files = read_headers(uploads).filter(f"NOT {_ACCEPTED}")
    candidate_lines = _data_lines(uploads).filter(
        "substring_index(line, ',', width) <> line"
    )
    bad_lines = _with_fields(candidate_lines).filter("too_long")
    return project(
        bad_files, "upload_id", line_no="bigint(NULL)", reason="status", text="content"
    ).union(
        project(
            bad_lines, "upload_id", "line_no", reason="'too_many_fields'", text="line"
        )
    )


def build_load_ledger(
    uploads: DataFrame, staged: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Return one row per upload, with its ``accepted`` flag and its staged and rejected line counts."""
    rejection_stats = aggregate(
        rejected,
        "upload_id",
        refused="bool_or(line_no IS NULL)",
        n_rejected="count(line_no)",
    )
    upload_stats = (
        uploads.selectExpr("upload_id", "file_name")
        .join(aggregate(staged, "upload_id", n_staged="count(*)"), "upload_id", "left")
        .join(rejection_stats, "upload_id", "left")
    )
    return project(
        upload_stats,
        "upload_id",
        "file_name",
        accepted="refused IS NOT TRUE",
        staged_rows="coalesce(n_staged, 0)",
        rejected_lines="coalesce(n_rejected, 0)",
    )


def _data_lines(uploads: DataFrame) -> DataFrame:
    """Explode accepted files into non-empty data lines, with the expected columns' indexes in ``places``."""
    accepted_files = derive(
        read_headers(uploads).filter(_ACCEPTED),
        width="size(names)",
        places=f"transform({_EXPECTED_COLUMNS}, name -> int(array_position(names, name)) - 1)",
    )
    explode_expr = (
        r"posexplode(split(replace(content, '\r\n', '\n'), '\n')) AS (line_index, line)"
    )
    lines = accepted_files.selectExpr("upload_id", "width", "places", explode_expr)
    return derive(
        lines.filter("line_index > 0 AND line <> ''"), line_no="line_index + 1L"
    )


def _with_fields(lines: DataFrame) -> DataFrame:
    return derive(
        derive_once(lines, "fields", _fields("line")), too_long="size(fields) > width"
    )


def _fields(line: str) -> str:
    """Build SQL that splits a line into unquoted fields. Most lines have no quotes and use a plain split."""
    raw_fields = f"""regexp_extract_all(concat(',', {line}), ',((?:"{_INSIDE_QUOTES}"?)?[^,]*+)')"""
    stripped = rf"""regexp_replace(field, r'\A"({_INSIDE_QUOTES})"?', '$1')"""
    unquoted = f"""IF(startswith(field, '"'), replace({stripped}, '""', '"'), field)"""
    return f"""IF(contains({line}, '"'), transform({raw_fields}, field -> {unquoted}), split({line}, ','))"""
