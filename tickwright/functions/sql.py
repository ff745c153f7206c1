"""Helpers for building Spark SQL identifiers, literals and column expressions."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def quoted(name: str) -> str:
    """Quote a column name."""
    return "`" + name.replace("`", "``") + "`"


def listed(names: Iterable[str]) -> str:
    """Quote column names and separate them with commas."""
    return ", ".join(quoted(name) for name in names)


def double(value: float) -> str:
    """Return a double literal with no loss of precision."""
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def text(value: str) -> str:
    """Return an escaped string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def instant(value: datetime) -> str:
    """Return a timestamp literal; a naive ``value`` is treated as UTC."""
    aware = value if value.tzinfo else value.replace(tzinfo=timezone.utc)
    return f"timestamp_micros({(aware - _EPOCH) // timedelta(microseconds=1)})"


def array(items: Iterable[str]) -> str:
    """Build an array from expressions."""
    return f"array({', '.join(items)})"


def struct(**fields: str) -> str:
    """Build a struct from named expressions."""
    field_args = ", ".join(f"{text(name)}, {value}" for name, value in fields.items())
    return f"named_struct({field_args})"


def all_not_null(names: Iterable[str]) -> str:
    """Build a predicate that is true if all the columns are non-null.

    ``dropna`` would produce a single predicate from which Catalyst infers a constraint for every
    subset of the columns' aliases. On a wide table, this makes query planning hang.
    """
    return " AND ".join(f"{quoted(name)} IS NOT NULL" for name in names)


def named(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword argument, for ``select`` or ``agg``."""
    return [F.expr(f"{value} AS {quoted(name)}") for name, value in expressions.items()]


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace one column per keyword argument."""
    if expressions.keys().isdisjoint(rows.columns):
        return rows.selectExpr(
            "*", *(f"{sql} AS {quoted(n)}" for n, sql in expressions.items())
        )
    return rows.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def with_column_evaluated_once(
    rows: DataFrame, name: str, expression: str
) -> DataFrame:
    """Add a column that is evaluated once per row, however often it is referenced downstream.

    Catalyst inlines a projected expression into each pushed-down filter, which would parse a
    document several times. Wrapping the expression in a generator blocks that predicate pushdown.
    """
    return rows.selectExpr("*", f"explode(array({expression})) AS {quoted(name)}")
