"""Helpers for writing small input tables and comparing results."""

import csv
import io
import math
import zipfile
from collections.abc import Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from routebeat import statements
from routebeat.sources.schemas import TABLE_SCHEMAS, TIMETABLE_COLUMNS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


@contextmanager
def configured(spark, settings):
    """Temporarily override the Spark session configuration."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def arrow_table(name, rows):
    """Build an Arrow input table from tuples in schema order or from dicts. Missing columns are null."""
    schema = pa.schema(
        (column, ARROW_TYPES[dtype])
        for column, dtype in map(str.split, TABLE_SCHEMAS[name].split(","))
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def append_input_file(folder, name, rows):
    """Append rows to an input table as a new Parquet part file."""
    table_dir = Path(folder) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_inputs(folder, **rows_by_table):
    """Write all input tables to `folder` and return its path. Unspecified tables are empty."""
    for name in TABLE_SCHEMAS:
        append_input_file(folder, name, rows_by_table.get(name, []))
    return str(folder)


def read_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def csv_text(header, rows, **dialect):
    text = io.StringIO()
    csv.writer(text, **dialect).writerows([header, *rows])
    return text.getvalue()


def zip_bytes(members, compression=zipfile.ZIP_DEFLATED):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def feed_files(**rows_by_table):
    """Build a feed's six GTFS files. Unspecified tables contain only a header."""
    return {
        f"{table}.txt": csv_text(columns, rows_by_table.get(table, []))
        for table, columns in TIMETABLE_COLUMNS.items()
    }


def run_sql(text, data_dir, **overrides):
    """Run a DuckDB query on the tables in `data_dir`, optionally overriding the rows of some tables."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = f"{data_dir}/{name}.parquet"
            connection.register(
                name,
                (
                    arrow_table(name, overrides[name])
                    if name in overrides
                    else pq.read_table(path)
                ),
            )
        return connection.sql(text).to_arrow_table()


def run_reference_sql(name, data_dir, **overrides):
    """Run the named query's reference SQL and return the rows as dicts."""
    return run_sql(statements.build_statement(name), data_dir, **overrides).to_pylist()


def collect_dicts(df):
    return [row.asDict() for row in df.collect()]


def _row_sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_floats,
        [round(value, 6) for value in row if isinstance(value, float)],
        [value is None for value in row],
    )


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows(df, expected):
    """Assert that a DataFrame's rows equal the expected tuples or dicts, ignoring order and within float tolerance."""
    actual_rows = sorted(map(tuple, df.collect()), key=_row_sort_key)
    columns = df.columns
    expected_rows = [
        (
            tuple(row[column] for column in columns)
            if isinstance(row, Mapping)
            else tuple(row)
        )
        for row in expected
    ]
    expected_rows.sort(key=_row_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(
            expected_row
        ), f"{columns} are not the {len(expected_row)} columns expected"
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{columns}\nfound    {actual_row}\nexpected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"
