"""Data quality checks on the input tables in a data directory."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from routebeat.models import Warehouse
from routebeat.operators.joins import lookup_join
from routebeat.period import DEFAULT_WINDOW, Period
from routebeat.quality import faults, gate, suite
from routebeat.workspace import new_folder

logger = logging.getLogger(__name__)


def dq_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate keys in each feed's timetable tables."""
    return gate.find_duplicate_keys(Warehouse.from_folder(spark, data_dir))


def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each feed's required columns after type casting."""
    return gate.count_missing_values(Warehouse.from_folder(spark, data_dir))


def dq_relationships(
    spark: SparkSession, data_dir: str, window: Period = DEFAULT_WINDOW
) -> DataFrame:
    """List the routes, services and weather days that are referenced by trips or fact rows but don't exist."""
    return gate.find_foreign_key_violations(
        Warehouse.from_folder(spark, data_dir, window)
    )


def dq_context_checks(
    spark: SparkSession, data_dir: str, window: Period = DEFAULT_WINDOW
) -> DataFrame:
    """Check each station's readings and each state's municipalities for null and duplicate keys."""
    return gate.check_context_keys(Warehouse.from_folder(spark, data_dir, window))


def dq_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: Period = DEFAULT_WINDOW,
    strict: bool = False,
) -> DataFrame:
    """Write a report of each feed's failure counts by check kind and whether the feed can be published.

    The overall outcome is logged. With `strict`, any failure raises `QualityGateError` after the report is written.
    """
    folder = output_dir or new_folder(spark, "quality")
    result = gate.run_quality_gate(
        Warehouse.from_folder(spark, data_dir, window), folder
    )
    logger.info("Quality gate %s", "passed" if result.passed else "failed")
    if strict and not result.passed:
        raise gate.QualityGateError(
            f"Some feeds fail their data checks; see the table dq_findings in {folder}"
        )
    return result.report


def dq_full_suite(
    spark: SparkSession, data_dir: str, window: Period = DEFAULT_WINDOW
) -> DataFrame:
    """Run the 68 checks declared on the 20 models and return the failure count for each check."""
    warehouse = Warehouse.from_folder(spark, data_dir, window).keep_detailed_runs()
    stations_df = warehouse.feeds.select("feed_id", "estacao")
    warehouse.fct_route_day = lookup_join(
        warehouse.fct_route_day, stations_df, ["feed_id"], "left", spread_by="route_id"
    )
    return suite.run_checks(lambda model: getattr(warehouse, model), suite.MODEL_CHECKS)


def frequency_window_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose frequency windows are unparseable, reversed, overlapping or ignored (headway <= 0)."""
    return faults.find_invalid_frequency_windows(
        Warehouse.from_folder(spark, data_dir).stg_frequencies
    )


def stop_time_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's stop times with an unknown stop or trip, or an invalid arrival or departure time."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return faults.count_invalid_stop_times(
        warehouse.stg_stop_times, warehouse.stg_stops, warehouse.stg_trips
    )


def weather_coverage_gaps(
    spark: SparkSession, data_dir: str, window: Period = DEFAULT_WINDOW
) -> DataFrame:
    """Find each station's date ranges without precipitation data, and the number of feeds affected."""
    warehouse = Warehouse.from_folder(spark, data_dir, window)
    return faults.find_rain_coverage_gaps(
        warehouse.dim_weather, warehouse.raw("weather_hours"), warehouse.feeds, window
    )
