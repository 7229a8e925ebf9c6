"""Write Parquet tables to `<folder>/<name>.parquet` and register them in the catalog."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from routebeat.functions import one_of
from routebeat.operators.tasks import map_concurrently
from routebeat.sinks import files

TABLE_NAME_PATTERN = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")

# Partition column of monthly tables: the first day of the row's month.
MONTH_COLUMN = "month_start"


def validate_table_name(name: str) -> str:
    """Return `name` if it is safe to use in SQL and in paths; otherwise raise ValueError."""
    if not TABLE_NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"Invalid table name {name!r}: use ASCII letters, digits and '_', no digit first"
        )
    return name


def table_path(folder: str, name: str) -> str:
    """Return a table's path. Writes only touch this subdirectory, never the rest of `folder`."""
    if not folder:
        raise ValueError(f"Table {name!r} needs a folder")
    return f"{folder}/{validate_table_name(name)}.parquet"


def write_table(
    rows: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table `name` in `folder` and return a DataFrame that reads it back."""
    path = table_path(folder, name)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(path, partitionBy=list(partition_by) or None)
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored_df.select(*rows.columns) if partition_by else stored_df


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write independent tables concurrently and return the stored DataFrames by table name."""
    spark = next(iter(tables.values())).sparkSession
    stored_dfs = map_concurrently(
        spark, lambda name: write_table(tables[name], folder, name), tables
    )
    return dict(zip(tables, stored_dfs))


def with_month(rows: DataFrame) -> DataFrame:
    """Add the month partition column, derived from the date column `data`."""
    return rows.selectExpr("*", f"trunc(data, 'month') AS {MONTH_COLUMN}")


def repartition_by_month(rows: DataFrame) -> DataFrame:
    """Add the partition column and rebalance on it, so each month is written as a few files sorted by date."""
    return (
        with_month(rows)
        .hint("rebalance", MONTH_COLUMN)
        .sortWithinPartitions(MONTH_COLUMN, "data")
    )


def date_pruning_predicate(rows: DataFrame) -> str:
    """Build a predicate that filters a monthly table to the dates in `rows` and prunes the other partitions."""
    dates = [row.data for row in rows.select("data").distinct().collect()]
    months = {date.replace(day=1) for date in dates}
    return f"{one_of(MONTH_COLUMN, months)} AND {one_of('data', dates)}"


def write_monthly_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a table partitioned by its existing month column and return the stored rows without that column."""
    stored_df = write_table(rows, folder, name, [MONTH_COLUMN])
    if not any(
        entry.startswith(MONTH_COLUMN)
        for entry in files.list_names(rows.sparkSession, table_path(folder, name))
    ):
        # An empty partitioned write produces no data files, so write unpartitioned to let readers infer the schema.
        stored_df = write_table(rows.limit(0), folder, name)
    return stored_df.drop(MONTH_COLUMN)


def append_rows(rows: DataFrame, folder: str, name: str) -> None:
    """Append rows to a log table."""
    rows.write.mode("append").parquet(table_path(folder, name))


def register_table(stored_df: DataFrame, path: str, name: str) -> DataFrame:
    """Create or replace the external table `name` in the current database over the existing data at `path`."""
    spark = stored_df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS `{validate_table_name(name)}`")
    return spark.catalog.createTable(
        name,
        path=files.qualify_path(spark, path),
        source="parquet",
        schema=stored_df.schema,
    )
