"""Helpers for building SQL expressions."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def named(**expressions: str) -> list[Column]:
    """Convert `name="SQL expression"` arguments into aliased columns for `select` or `agg`."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def literal(value: str | int | date | Sequence | None) -> str:
    """Format a string, integer, date, None or a sequence of these as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, date):
        return f"DATE '{value}'"
    if isinstance(value, int):
        return str(value)
    return f"array({', '.join(map(literal, value))})"


def one_of(column: str, values: Collection) -> str:
    """Build an `IN` filter on literal values that supports predicate pushdown."""
    return (
        f"{column} IN ({', '.join(map(literal, sorted(values)))})"
        if values
        else "false"
    )


def label(code_expr: str, labels: Mapping, default_expr: str = "NULL") -> str:
    """Build a `CASE` expression that maps `code_expr` to its literal in `labels`, falling back to `default_expr`."""
    when_clauses = " ".join(
        f"WHEN {literal(key)} THEN {literal(value)}" for key, value in labels.items()
    )
    return f"CASE {code_expr} {when_clauses} ELSE {default_expr} END"


def rounded(value: str, decimals: int = 0) -> str:
    """Round `value` half away from zero.

    Rounding to six decimals first prevents floating-point summation order from changing which way a tie rounds.
    """
    return f"round(round(double({value}), 6), {decimals})"
