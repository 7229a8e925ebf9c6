"""Queries for inspecting the downloads in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routebeat.sinks.tables import write_table
from routebeat.sources import population, weather, zips
from routebeat.sources.schemas import TIMETABLE_COLUMNS
from routebeat.sources.tables import read_table
from routebeat.workspace import new_folder


def archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files in every feed archive with their size and checksum."""
    members_df = zips.list_members(
        read_table(spark, data_dir, "feed_archives").drop("fetched_at")
    )
    return members_df.select(
        "archive_id", "member_no", "feed_id", "member_name", "n_bytes", "sha256"
    )


def extract_station_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Search the weather zips for the file of each station referenced by a feed.

    Stations not found in any zip are written to the `missing_stations` table.
    """
    folder = output_dir or new_folder(spark, "stations")
    stations_df = weather.get_required_stations(read_table(spark, data_dir, "feeds"))
    members_df = weather.find_station_members(
        read_table(spark, data_dir, "weather_files"), stations_df
    )
    matched_df = write_table(members_df, folder, "station_members")
    write_table(
        stations_df.join(
            matched_df.select("estacao").distinct(), "estacao", "left_anti"
        ),
        folder,
        "missing_stations",
    )
    return matched_df


def weather_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station file's validation status, encoding, station and measurement column positions."""
    files_df = weather.parse_station_files(read_table(spark, data_dir, "weather_files"))
    return files_df.select("file_id", "member", "status", *weather.HEADER_COLUMNS)


def population_payload_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every population payload and flag the latest valid one for each state."""
    return population.check_payloads(read_table(spark, data_dir, "population_payloads"))
