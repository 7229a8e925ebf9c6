"""Scalar SQL expression builders.

Each function takes and returns Spark SQL strings, so calls compose inside `selectExpr`, `where` and
`named`, and a long expression is sent to the JVM in a single call. All use only built-in Spark functions.
"""

from routebeat.functions.cells import (
    clock_seconds,
    compact_date,
    finite,
    integer,
    iso_date,
    number,
)
from routebeat.functions.dates import day_key, is_weekend, iso_weekday
from routebeat.functions.expressions import label, literal, named, one_of, rounded
from routebeat.functions.text import folded, stripped

__all__ = [
    "clock_seconds",
    "compact_date",
    "day_key",
    "finite",
    "folded",
    "integer",
    "is_weekend",
    "iso_date",
    "iso_weekday",
    "label",
    "literal",
    "named",
    "number",
    "one_of",
    "rounded",
    "stripped",
]
