"""Jobs that write and maintain tables from the input tables in a data directory.

Each job writes to `output_dir` and returns a report. Rerunning a job with the same `output_dir` is safe, even
after an interrupted run. Without an `output_dir`, the tables are temporary and last until the application ends.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from routebeat.analytics import stops
from routebeat.demand.boosting import DEFAULT_TREES, TreeSettings
from routebeat.demand.features import CUT_DATE
from routebeat.models import Warehouse, staging
from routebeat.models.supply import ROUTE_KEY
from routebeat.models.warehouse import PublishedWarehouse
from routebeat.operators.joins import lookup_join
from routebeat.operators.tasks import run_concurrently
from routebeat.operators.unions import union_all
from routebeat.period import DEFAULT_WINDOW, Period
from routebeat.plans import build, nightly, readings, rolling
from routebeat.sinks import files
from routebeat.sinks.tables import table_path, write_table
from routebeat.sources import landing
from routebeat.sources.tables import has_table, read_table
from routebeat.workspace import materialize, new_folder

DOWNLOAD_TABLES = ("feed_archives", "weather_files", "population_payloads")


def _read_downloads(
    spark: SparkSession, data_dir: str, landing_dir: str | None
) -> dict[str, DataFrame]:
    if landing_dir:
        return landing.read_download_tables(spark, landing_dir)
    return {name: read_table(spark, data_dir, name) for name in DOWNLOAD_TABLES}


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: Period = DEFAULT_WINDOW,
) -> DataFrame:
    """Validate all feeds, publish dimensions, fact table and marts for those that pass, and summarize each feed."""
    warehouse = Warehouse.from_folder(spark, data_dir, window)
    return build.build(
        warehouse, output_dir or new_folder(spark, "warehouse")
    ).summary()


def published_stop_map(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: Period = DEFAULT_WINDOW,
    limit: int = stops.MAX_MAP_STOPS,
) -> DataFrame:
    """Return each geolocated stop in a published warehouse with its passage count, rank, intensity and map centre.

    If `data_dir` contains raw timetables rather than a warehouse, first build one from them in `output_dir`.
    """
    folder = data_dir
    if has_table(spark, data_dir, "gtfs_trips"):
        folder = output_dir or new_folder(spark, "warehouse")
        build_warehouse(spark, data_dir, folder, window)
    published = PublishedWarehouse.from_folder(spark, folder, window)
    return stops.build_stop_map(published.dim_stop, published.stop_passages, limit)


def nightly_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: Period = DEFAULT_WINDOW,
    landing_dir: str | None = None,
    cut_date: date = CUT_DATE,
    settings: TreeSettings = DEFAULT_TREES,
) -> DataFrame:
    """Ingest the downloads, build and validate the warehouse, train and save the model, and summarize each feed."""
    window = Period.required(window)
    downloads = _read_downloads(spark, data_dir, landing_dir)
    feeds_df = read_table(spark, data_dir, "feeds")
    folder = output_dir or new_folder(spark, "nightly")
    return nightly.run_nightly(
        downloads, feeds_df, folder, window, cut_date, settings
    ).feeds


def roll_fact_window(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: Period = DEFAULT_WINDOW,
    new_window: Period | None = None,
) -> DataFrame:
    """Load the fact table for `window`, roll it to `new_window` (default: a month later) and count rows per month.

    If the table already exists, it is rolled from its current window, which is also the baseline for the counts.
    """
    store = rolling.fact_store(spark, output_dir or new_folder(spark, "rolled"))
    if not store.live_loads():
        rolling.sync_fact_to_window(
            store, Warehouse.from_folder(spark, data_dir, window)
        )
    before_df = store.read(rolling.FACT_TABLE)
    rolling.sync_fact_to_window(
        store, Warehouse.from_folder(spark, data_dir, new_window or window.rolled())
    )
    return rolling.window_change_report(before_df, store.read(rolling.FACT_TABLE))
