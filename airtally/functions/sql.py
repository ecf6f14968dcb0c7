"""Helpers for building DataFrames from named SQL expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def derive(frame: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns using SQL expressions, each evaluated against the input columns."""
    return frame.withColumns({name: F.expr(expr) for name, expr in columns.items()})


def derive_once(frame: DataFrame, name: str, expr: str) -> DataFrame:
    """Add an expensive column via a single-row generator so that downstream filters do not recompute it."""
    return frame.selectExpr("*", f"explode(array({expr})) AS {name}")


def split_generated_code(frame: DataFrame) -> DataFrame:
    """Force downstream operators into a separate generated method, leaving the rows unchanged.

    Whole-stage codegen fuses adjacent operators into one method, and the JVM does not JIT-compile
    methods over 8,000 bytes. Two consecutive operators over many columns can exceed that limit, so
    a single-row generator is inserted to separate them.
    """
    return derive_once(frame, "_split", "0").drop("_split")


def project(frame: DataFrame, /, *kept: str, **columns: str) -> DataFrame:
    """Select the positional expressions, followed by the keyword expressions aliased to their names."""
    return frame.selectExpr(*kept, *_alias_expressions(columns))


def aggregate(frame: DataFrame, /, *keys: str, **columns: str) -> DataFrame:
    """Group by the key expressions and compute the named aggregates."""
    return frame.groupBy(*map(F.expr, keys)).agg(
        *map(F.expr, _alias_expressions(columns))
    )


def explode_records(records: Iterable[Mapping[str, str]]) -> str:
    """Build a SQL generator that explodes each input row into one row per record of named expressions."""
    structs = (f"struct({', '.join(_alias_expressions(record))})" for record in records)
    return f"inline({array(structs)})"


def array(exprs: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(exprs)})"


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body`` so that the value is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def count_true(conditions: Iterable[str]) -> str:
    """Count the conditions that are true for a row, treating null as false."""
    return "(" + " + ".join(f"IF({condition}, 1, 0)" for condition in conditions) + ")"


def literal(value: str | float | None) -> str:
    """Build a SQL string or double literal. None becomes a null double."""
    if value is None:
        return "CAST(NULL AS DOUBLE)"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"double('{float(value)!r}')"


def quoted(name: str) -> str:
    """Quote a column or table identifier, escaping any embedded backticks."""
    return "`" + name.replace("`", "``") + "`"


def _alias_expressions(columns: Mapping[str, str]) -> list[str]:
    return [f"{expr} AS {quoted(name)}" for name, expr in columns.items()]
