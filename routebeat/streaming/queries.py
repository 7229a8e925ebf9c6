"""Streaming jobs over the input tables of a data directory.

Each job processes the available files of its table, at most `files_per_batch` per micro-batch, and returns its
stored output. Rerunning with the same `output_dir` resumes from the checkpoint and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routebeat.demand import registry, scenarios
from routebeat.demand.boosting import DEFAULT_TREES, TreeSettings
from routebeat.demand.queries import load_or_train_model
from routebeat.models import Warehouse, staging
from routebeat.period import DEFAULT_WINDOW, Period
from routebeat.sources.tables import FILES_PER_BATCH, read_table, stream_table
from routebeat.streaming import downloads, requests, stops, weather
from routebeat.workspace import materialize, new_folder


def _stream_readings(
    spark: SparkSession, data_dir: str, window: Period, files_per_batch: int
) -> DataFrame:
    return staging.weather_with_arrival_time(
        stream_table(spark, data_dir, "weather_hours", files_per_batch), window
    )


def stream_feed_archives(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest incoming feed archives and upsert each feed's latest valid edition into the raw tables."""
    archives = stream_table(spark, data_dir, "feed_archives", files_per_batch)
    return downloads.upsert_latest_editions(
        archives, output_dir or new_folder(spark, "stream")
    )


def stream_stop_passages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain a running count of passages per stop, and flag stops missing from their feed's stops table."""
    stop_times = stream_table(spark, data_dir, "gtfs_stop_times", files_per_batch)
    output_path = output_dir or new_folder(spark, "stream")
    return stops.count_passages(
        stop_times, read_table(spark, data_dir, "gtfs_stops"), output_path
    )


def stream_scenario_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: Period = DEFAULT_WINDOW,
    files_per_batch: int = FILES_PER_BATCH,
    model_dir: str | None = None,
    settings: TreeSettings = DEFAULT_TREES,
) -> DataFrame:
    """Score each incoming what-if request exactly once, using the model saved in `model_dir`.

    If `model_dir` is not set, the first run trains a model and saves it to `output_dir` for later runs to reuse.
    """
    output_path = output_dir or new_folder(spark, "stream")
    warehouse = Warehouse.from_folder(spark, data_dir, window).keep("runs")
    if not model_dir and registry.has_model(spark, output_path):
        model_dir = output_path
    model = load_or_train_model(warehouse, model_dir, output_path, settings)
    request_stream = stream_table(spark, data_dir, "demand_scenarios", files_per_batch)
    return requests.process_requests(
        request_stream,
        materialize(scenarios.build_route_lookup(warehouse)),
        model,
        output_path,
    )
