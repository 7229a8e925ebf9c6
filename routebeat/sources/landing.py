"""Read files in a landing directory as the download tables used by ingestion.

    <root>/timetables/<feed_id>/*.zip    feed editions, or
    <root>/timetables/<feed_id>/*.txt    the same files, unpacked
    <root>/weather/*                     station files and yearly zips
    <root>/population/<state>/*.json     statistics API responses

A file's modification time is used as its download time, and a hash of its path as its ID.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routebeat.functions import literal, named
from routebeat.operators.joins import lookup_join
from routebeat.operators.unions import union_all
from routebeat.sources.csv_blocks import cut_files
from routebeat.sources.timetables import TABLES

PATH_PARTS = {
    "parent": "element_at(split(path, '/'), -2)",
    "file_name": "substring_index(path, '/', -1)",
}


def _read_landed_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    files_df = spark.read.load(
        folder, format="binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files_df.select(
        *named(
            file_id="xxhash64(path)",
            **PATH_PARTS,
            fetched_at="convert_timezone('UTC', cast(modificationTime AS timestamp_ntz))",
        ),
        "content",
    )


def _read_unpacked_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Read each feed's six unpacked files as blocks sharing one ID and timestamp; missing files get null content."""
    pattern = "{" + ",".join(TABLES) + "}.txt"
    files_df = _read_landed_files(spark, folder, pattern).drop("content")
    expected_df = (
        files_df.groupBy("parent")
        .agg(*named(file_id="min(file_id)", fetched_at="max(fetched_at)"))
        .selectExpr("*", f"explode({literal(TABLES)}) AS loose_table")
        .selectExpr("*", "concat(loose_table, '.txt') AS file_name")
    )
    raw_blocks_df = cut_files(
        spark.read.text(
            folder, lineSep="\n", pathGlobFilter=pattern, recursiveFileLookup=True
        )
    )
    blocks_df = raw_blocks_df.select("block_no", *named(**PATH_PARTS, content="text"))
    missing_df = expected_df.join(
        blocks_df.select(*PATH_PARTS).distinct(), list(PATH_PARTS), "left_anti"
    )
    return union_all(
        [
            lookup_join(blocks_df, expected_df, PATH_PARTS, spread_by="block_no"),
            missing_df,
        ]
    )


def feed_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read zipped and unpacked feeds into one DataFrame so that both go through the same validation."""
    zipped_df = _read_landed_files(spark, f"{folder}/*", "*.[zZ][iI][pP]")
    feed_id_expr = "coalesce(try_cast(parent AS bigint), raise_error(concat('Not a feed id: folder ', parent)))"
    return union_all(
        [zipped_df, _read_unpacked_feeds(spark, f"{folder}/*")]
    ).selectExpr(
        "file_id AS archive_id",
        f"{feed_id_expr} AS feed_id",
        "fetched_at",
        "content",
        "loose_table",
        "block_no",
    )


def weather_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read station files and zips recursively; the same file name may appear in several subdirectories."""
    return _read_landed_files(spark, folder, "*").drop("parent")


def population_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Read JSON payloads, taking each one's state from its parent directory name."""
    payloads_df = _read_landed_files(spark, folder, "*.json")
    return payloads_df.selectExpr(
        "file_id AS payload_id", "parent AS uf", "fetched_at", "string(content) AS body"
    )


def read_download_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Read the three download tables from a landing directory, keyed by table name."""
    return {
        "feed_archives": feed_archives(spark, f"{root}/timetables"),
        "weather_files": weather_files(spark, f"{root}/weather"),
        "population_payloads": population_payloads(spark, f"{root}/population"),
    }
