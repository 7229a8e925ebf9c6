"""Helpers for reading a corpus and isolating its columns from an operator's intermediate columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routebeat.functions import named
from routebeat.sinks import files
from routebeat.sinks.tables import table_path

TEXT = "coalesce(text, '')"
TEXT_BYTES = f"binary(make_valid_utf8({TEXT}))"
# Count one extra end-of-document byte so that empty documents have a nonzero size.
SIZE = f"bigint(octet_length({TEXT})) + 1"
WHITE_SPACE = " \t\n\x0b\x0c\r"

ROW_GROUP_BYTES = 128 << 20


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a text table from a data directory, with enough partitions to use every core."""
    return repartition_small_table(spark.read.parquet(table_path(data_dir, table_name)))


def repartition_small_table(df: DataFrame) -> DataFrame:
    """Repartition a table across all cores if it has fewer files than cores and each is too small to split."""
    spark, paths = df.sparkSession, df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if 0 < len(paths) < cores and all(
        files.size(spark, path) <= ROW_GROUP_BYTES for path in paths
    ):
        return df.repartition(cores)
    return df


def pack_rows(df: DataFrame, *columns: Column, **expressions: str) -> DataFrame:
    """Pack the input columns into a `row` struct and add intermediate columns without name collisions."""
    return df.select(F.struct("*").alias("row"), *columns, *named(**expressions))


def unpack_rows(df: DataFrame, *output_cols: str) -> DataFrame:
    """Expand the `row` struct and add `output_cols`, replacing any columns with the same names."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    return df.select(*(columns | {name: F.col(name) for name in output_cols}).values())
