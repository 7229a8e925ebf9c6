"""Streaming ingestion of downloads. Invalid downloads are recorded without failing the stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routebeat.functions import named
from routebeat.operators.unions import union_all
from routebeat.period import Period
from routebeat.plans import editions
from routebeat.sinks.loads import IncrementalTables
from routebeat.sources import timetables, weather
from routebeat.sources.schemas import TABLE_SCHEMAS
from routebeat.streaming.runner import run_available_now, foreach_batch_writer
from routebeat.workspace import materialize

CHECKS_TABLE = "archive_checks"
CHECK_SCHEMA = (
    "archive_id bigint, table_name string, feed_id bigint, fetched_at timestamp_ntz, status string, "
    "missing_columns string, n_rows bigint"
)
COUNTED_TABLES = ("routes", "trips", "stop_times", "frequencies")
WEATHER_SCHEMAS = {
    "weather_hours": f"file_id bigint, {TABLE_SCHEMAS['weather_hours']}",
    "refused_weather_files": "file_id bigint, file_name string, member string, status string",
}


def archive_log(spark: SparkSession, folder: str) -> IncrementalTables:
    """Return the validation log of all processed archives, including rejection reasons."""
    return IncrementalTables(spark, f"{folder}/log", {CHECKS_TABLE: CHECK_SCHEMA})


def upsert_latest_editions(archives_df: DataFrame, folder: str) -> DataFrame:
    """Upsert each feed's latest valid edition into the raw timetable tables and return a per-feed summary."""
    spark = archives_df.sparkSession
    store = editions.timetable_store(spark, folder)
    log = archive_log(spark, folder)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        unpacked = timetables.unpack(batch_df)
        log.load({CHECKS_TABLE: unpacked.checks}, batch_id)
        editions.apply_editions(store, unpacked)

    run_available_now(folder, archives=foreach_batch_writer(archives_df, ingest_batch))
    archive_status_df = (
        log.read(CHECKS_TABLE)
        .groupBy("feed_id", "archive_id")
        .agg(*named(refused="bool_or(status != 'ok')"))
    )
    row_indicator_dfs = [
        store.read(f"gtfs_{table}").selectExpr("feed_id", f"1 AS {table}")
        for table in COUNTED_TABLES
    ]
    agg_exprs = named(
        n_archives="count(refused)",
        n_refused="count_if(refused)",
        archive_id="max(archive_id)",
        **{
            f"n_{table}": f"if(count(archive_id) = 0, NULL, count({table}))"
            for table in COUNTED_TABLES
        },
    )
    input_dfs = [
        archive_status_df.drop("archive_id"),
        store.read(editions.EDITIONS),
        *row_indicator_dfs,
    ]
    return union_all(input_dfs).groupBy("feed_id").agg(*agg_exprs)


def weather_store(spark: SparkSession, folder: str) -> IncrementalTables:
    """Return the store of ingested weather readings and rejected station files."""
    return IncrementalTables(spark, folder, WEATHER_SCHEMAS)


def append_readings(downloads_df: DataFrame, folder: str, period: Period) -> DataFrame:
    """Append each download's readings exactly once and return all stored readings."""
    store = weather_store(downloads_df.sparkSession, folder)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = materialize(weather.parse_station_files(batch_df))
        readings_df = weather.parse_readings(parsed_df, period)
        rejected_df = weather.get_rejected_files(parsed_df)
        store.load(
            {"weather_hours": readings_df, "refused_weather_files": rejected_df},
            batch_id,
        )

    run_available_now(
        folder, weather_files=foreach_batch_writer(downloads_df, ingest_batch)
    )
    return store.read("weather_hours")


def summarize_downloads(readings_df: DataFrame) -> DataFrame:
    """Aggregate the row count, date range, total precipitation and mean temperature per download and station."""
    return readings_df.groupBy("file_id", "estacao").agg(
        *named(
            n_rows="count(*)",
            first_date="min(data)",
            last_date="max(data)",
            precipitacao_total_mm="sum(precipitacao_mm)",
            temperatura_media_c="avg(temperatura_c)",
        )
    )
