"""Reference SQL for validating the Spark query results against DuckDB.

Each package keeps its statements in `sql/<name>.sql`. They favor clarity over speed, assume the default window
and periods, and read from views named after the input tables. A first line `-- uses: a, b` declares dependencies
on other statements, and the `as_number`, `as_integer` and `as_date` macros parse string values.
"""

from __future__ import annotations

import functools
import re
from graphlib import TopologicalSorter
from pathlib import Path

DEPENDENCY_PREFIX = "-- uses:"

_NUMBER = r"try_cast(regexp_extract(CELL, '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1) AS double)"
CELL_PARSERS = {
    "number": f"if(isfinite({_NUMBER}), {_NUMBER}, NULL)",
    "integer": f"try_cast(round({_NUMBER}) AS int)",
    "date": "if(regexp_full_match(CELL, '[0-9]{8}') AND CELL >= '0001', try_strptime(CELL, '%Y%m%d')::date, NULL)",
}


@functools.cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def names() -> list[str]:
    """Return the names of all statements."""
    return list(_load_sql_files())


def _resolve_dependencies(name: str) -> dict[str, list[str]]:
    first_line = _load_sql_files()[name].partition("\n")[0]
    dependencies = (
        first_line.removeprefix(DEPENDENCY_PREFIX).replace(",", " ").split()
        if first_line.startswith(DEPENDENCY_PREFIX)
        else []
    )
    return functools.reduce(
        dict.__or__, map(_resolve_dependencies, dependencies), {name: dependencies}
    )


def build_statement(name: str) -> str:
    """Build a self-contained `SELECT` with its dependencies inlined as CTEs and its macros expanded."""
    cte_names = TopologicalSorter(_resolve_dependencies(name)).static_order()
    sql = (
        "WITH "
        + ",\n".join(f"{cte} AS (\n{_load_sql_files()[cte]})" for cte in cte_names)
        + f"\nSELECT * FROM {name}"
    )
    return re.sub(
        r"\bas_(\w+)\((.+?)\)",
        lambda match: CELL_PARSERS[match[1]].replace("CELL", match[2]),
        sql,
    )
