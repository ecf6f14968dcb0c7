"""Standardization of raw readings into typed rows with canonical city names."""

from collections import Counter
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from airtally.functions.sql import derive, project, quoted
from airtally.functions.text import (
    finite_or_null,
    parse_number,
    parse_timestamp,
    normalise_name,
)
from airtally.operators.lookup import join_lookup
from airtally.schema import KEY, MEASURES


def normalize_columns(df: DataFrame) -> DataFrame:
    """Trim and lowercase column names, replacing spaces with underscores."""
    names = [name.strip().lower().replace(" ", "_") for name in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(f"column names clash once tidied: {', '.join(duplicates)}")
    return df.toDF(*names)


def union_readings(*batches: DataFrame) -> DataFrame:
    """Union batches by column name, filling missing columns with null."""
    return reduce(
        lambda acc, batch: acc.unionByName(batch, allowMissingColumns=True), batches
    )


def normalize_labels(readings: DataFrame) -> DataFrame:
    """Normalize whitespace and case in city names. Blank names become null."""
    return derive(readings, city=normalise_name("string(city)"))


def apply_aliases(readings: DataFrame, aliases: DataFrame) -> DataFrame:
    """Replace each city that exactly matches an ``alias`` with its current name. Chains are not followed."""
    alias_lookup = project(aliases, city="alias", _current_name="city")
    salt_columns = ", ".join(
        quoted(name) for name in readings.columns if name not in MEASURES
    )
    joined = join_lookup(readings, alias_lookup, "city", spread_by=salt_columns)
    renamed = derive(joined, city="coalesce(_current_name, city)")
    return renamed.selectExpr(*map(quoted, readings.columns))


def parse_timestamps(readings: DataFrame) -> DataFrame:
    """Parse timestamp strings. Anything but a valid timestamp without a time zone becomes null."""
    return derive(readings, timestamp=parse_timestamp("string(timestamp)"))


def coerce_numeric(df: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Cast the columns to double. Unparseable strings, NaN and infinities become null."""
    dtypes = dict(df.dtypes)
    cast_exprs = {
        name: (
            parse_number(name)
            if dtypes[name] == "string"
            else finite_or_null(f"double({name})")
        )
        for name in columns
    }
    return derive(df, **cast_exprs)


def drop_bad_timestamps(readings: DataFrame) -> DataFrame:
    """Drop rows whose timestamp could not be parsed."""
    return readings.filter("timestamp IS NOT NULL")


def drop_missing_keys(readings: DataFrame) -> DataFrame:
    """Drop rows with a null city or timestamp."""
    return readings.dropna(subset=list(KEY))


def standardize_keys(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Standardize the city and parse the timestamp of every raw row, leaving measures unchanged."""
    return apply_aliases(parse_timestamps(normalize_labels(raw)), aliases)


def standardize_readings(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Standardize the keys and cast the measures of every raw row. Unparseable values become null."""
    return coerce_numeric(standardize_keys(raw, aliases))


def valid_readings(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return the standardized rows that have both a city and a timestamp."""
    return drop_missing_keys(standardize_readings(raw, aliases))


def with_status(standardized: DataFrame) -> DataFrame:
    """Add ``status``: ``bad_timestamp``, ``missing_city`` or ``valid``, in that order of precedence."""
    return derive(standardized, status=_status("city", "timestamp"))


def rejected_readings(raw: DataFrame) -> DataFrame:
    """Return invalid rows with their raw values and the rejection reason in ``status``."""
    status_expr = _status(
        normalise_name("string(city)"), parse_timestamp("string(timestamp)")
    )
    return derive(raw, status=status_expr).filter("status <> 'valid'")


def _status(city_expr: str, timestamp_expr: str) -> str:
    return f"""CASE WHEN {timestamp_expr} IS NULL THEN 'bad_timestamp'
        WHEN {city_expr} IS NULL THEN 'missing_city' ELSE 'valid' END"""
