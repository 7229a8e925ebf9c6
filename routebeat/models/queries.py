"""Entry points that compute each warehouse model from the input tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routebeat.models.warehouse import Warehouse
from routebeat.period import DEFAULT_WINDOW, Period
from routebeat.sinks.tables import write_monthly_table, write_table
from routebeat.workspace import new_folder


def stg_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw stops to the staging schema."""
    return Warehouse.from_folder(spark, data_dir).stg_stops


def stg_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw routes to the staging schema."""
    return Warehouse.from_folder(spark, data_dir).stg_routes


def stg_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw trips to the staging schema."""
    return Warehouse.from_folder(spark, data_dir).stg_trips


def stg_stop_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw stop times to the staging schema and add a surrogate key."""
    return Warehouse.from_folder(spark, data_dir).stg_stop_times


def stg_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the weekday flags and date ranges of the service calendars."""
    return Warehouse.from_folder(spark, data_dir).stg_calendar


def stg_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw frequencies, adding a surrogate key and start and end times in seconds of the service day."""
    return Warehouse.from_folder(spark, data_dir).stg_frequencies


def stg_weather(
    spark: SparkSession, data_dir: str, window: Period = DEFAULT_WINDOW
) -> DataFrame:
    """Filter weather readings to the date window and add a surrogate key."""
    return Warehouse.from_folder(spark, data_dir, window).stg_weather


def stg_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed town records from the current population payloads."""
    return Warehouse.from_folder(spark, data_dir).stg_population


def pattern_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily departures, mean headway and stop count for each trip pattern."""
    return Warehouse.from_folder(spark, data_dir).pattern_supply


def service_dates(
    spark: SparkSession, data_dir: str, window: Period = DEFAULT_WINDOW
) -> DataFrame:
    """Return each service's active dates within the date window."""
    return Warehouse.from_folder(spark, data_dir, window).service_dates


def int_route_day(
    spark: SparkSession, data_dir: str, window: Period = DEFAULT_WINDOW
) -> DataFrame:
    """Return daily supply per route, with unrounded departures and headway in seconds."""
    return Warehouse.from_folder(spark, data_dir, window).int_route_day


def int_weather_day(
    spark: SparkSession, data_dir: str, window: Period = DEFAULT_WINDOW
) -> DataFrame:
    """Aggregate weather readings by station and day."""
    return Warehouse.from_folder(spark, data_dir, window).int_weather_day


def dim_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stop dimension, with coordinates."""
    return Warehouse.from_folder(spark, data_dir).dim_stop


def dim_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route dimension, with each route's mode of transport."""
    return Warehouse.from_folder(spark, data_dir).dim_route


def dim_time(
    spark: SparkSession, data_dir: str, window: Period = DEFAULT_WINDOW
) -> DataFrame:
    """Return the time dimension, with the number of feeds in service on each day."""
    return Warehouse.from_folder(spark, data_dir, window).dim_time


def dim_weather(
    spark: SparkSession, data_dir: str, window: Period = DEFAULT_WINDOW
) -> DataFrame:
    """Return the weather dimension: rain and temperature per station and day."""
    return Warehouse.from_folder(spark, data_dir, window).dim_weather


def dim_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the population of each town, as context for its feeds."""
    return Warehouse.from_folder(spark, data_dir).dim_population


def fct_route_day(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: Period = DEFAULT_WINDOW,
) -> DataFrame:
    """Write the fact table: departures, headway and stops per trip for every route and day."""
    fact = Warehouse.from_folder(spark, data_dir, window).monthly_fact
    return write_monthly_table(
        fact, output_dir or new_folder(spark, "fact"), "fct_route_day"
    )


def mart_supply_daily(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: Period = DEFAULT_WINDOW,
) -> DataFrame:
    """Write each feed's daily supply time series, with calendar and weather attributes."""
    mart = Warehouse.from_folder(spark, data_dir, window).mart_supply_daily
    return write_table(
        mart, output_dir or new_folder(spark, "mart"), "mart_supply_daily"
    )


def mart_supply_route(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: Period = DEFAULT_WINDOW,
) -> DataFrame:
    """Write each route's supply summary for the date window."""
    mart = Warehouse.from_folder(spark, data_dir, window).mart_supply_route
    return write_table(
        mart, output_dir or new_folder(spark, "mart"), "mart_supply_route"
    )
