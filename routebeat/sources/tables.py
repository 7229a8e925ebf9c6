"""Readers for the input tables in a data directory, each a Parquet file or directory named `<name>.parquet`."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from routebeat.sinks import files
from routebeat.sinks.tables import table_path
from routebeat.sources.schemas import TABLE_SCHEMAS

FILES_PER_BATCH = 10_000


class MissingTableError(FileNotFoundError):
    """Raised when a table required by the job does not exist."""


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the table `name` exists in `folder`."""
    return files.exists(spark, table_path(folder, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    if not has_table(spark, data_dir, name):
        raise MissingTableError(
            f"This job needs the raw table {name}, and there is none in {data_dir}"
        )
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a streaming file source."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source rejects a plain path to a single file, but a glob works for both files and directories.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")


def local_table(
    spark: SparkSession, schema: str, records: Sequence[Mapping] = ()
) -> DataFrame:
    """Create a small DataFrame from driver-side records, such as a run log entry; empty by default."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema)), spark_schema
    ).coalesce(1)
