"""Staging models: cast types and add keys. Rows are not dropped or merged, and malformed values never fail a job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from routebeat.functions import (
    clock_seconds,
    compact_date,
    day_key,
    finite,
    integer,
    number,
)
from routebeat.period import Period
from routebeat.sources.schemas import WEEKDAYS

# SQL expressions that identify a timetable row within its feed, built from the raw values before casting.
ROW_KEYS = {
    "stops": "stop_id",
    "routes": "route_id",
    "trips": "trip_id",
    "stop_times": "concat(trip_id, '-', stop_sequence)",
    "calendar": "service_id",
    "frequencies": "concat(trip_id, '-', start_time)",
}


def stops(raw_df: DataFrame) -> DataFrame:
    """Return stops with numeric coordinates."""
    coordinate_exprs = (
        f"{number(column)} AS {column}" for column in ("stop_lat", "stop_lon")
    )
    return raw_df.selectExpr("feed_id", "stop_id", "stop_name", *coordinate_exprs)


def routes(raw_df: DataFrame) -> DataFrame:
    """Return routes with `route_type` cast to an integer."""
    route_type_expr = f"{integer('route_type')} AS route_type"
    return raw_df.selectExpr(
        "feed_id", "route_id", "route_short_name", "route_long_name", route_type_expr
    )


def trips(raw_df: DataFrame) -> DataFrame:
    """Return trip patterns with `direction_id` cast to an integer."""
    direction_expr = f"{integer('direction_id')} AS direction_id"
    return raw_df.selectExpr(
        "feed_id", "trip_id", "route_id", "service_id", "trip_headsign", direction_expr
    )


def stop_times(raw_df: DataFrame) -> DataFrame:
    """Add a surrogate key and cast `stop_sequence` to an integer. Times stay strings, as they may exceed 24:00:00."""
    return raw_df.selectExpr(
        "feed_id",
        f"{ROW_KEYS['stop_times']} AS stop_time_id",
        "trip_id",
        "stop_id",
        f"{integer('stop_sequence')} AS stop_sequence",
        "arrival_time",
        "departure_time",
    )


def calendar(raw_df: DataFrame) -> DataFrame:
    """Return service calendars with integer weekday flags and parsed start and end dates."""
    return raw_df.selectExpr(
        "feed_id",
        "service_id",
        *(f"{integer(weekday)} AS {weekday}" for weekday in WEEKDAYS),
        *(
            f"{compact_date(column)} AS {column}"
            for column in ("start_date", "end_date")
        ),
    )


def frequencies(raw_df: DataFrame) -> DataFrame:
    """Return frequency windows with a surrogate key, an integer headway and bounds in seconds of the service day."""
    return raw_df.selectExpr(
        "feed_id",
        f"{ROW_KEYS['frequencies']} AS frequency_id",
        "trip_id",
        "start_time",
        "end_time",
        f"{integer('headway_secs')} AS headway_secs",
        f"{clock_seconds('start_time')} AS start_secs",
        f"{clock_seconds('end_time')} AS end_secs",
    )


def weather_with_arrival_time(raw_df: DataFrame, window: Period) -> DataFrame:
    """Filter readings to the date window and replace non-finite measures with null, keeping `received_at`."""
    measure_exprs = (
        f"{finite(column)} AS {column}"
        for column in ("precipitacao_mm", "temperatura_c")
    )
    return raw_df.filter(window.holds()).selectExpr(
        "data", "hora_utc", "estacao", "uf", *measure_exprs, "received_at"
    )


def weather(raw_df: DataFrame, window: Period) -> DataFrame:
    """Return the readings in the date window, keyed by station, date and hour."""
    key_expr = f"concat({day_key('estacao')}, '|', hora_utc) AS clima_sk"
    return weather_with_arrival_time(raw_df, window).selectExpr(
        key_expr, "* EXCEPT (received_at)"
    )


def population(raw_df: DataFrame) -> DataFrame:
    """Return towns with their population."""
    return raw_df.selectExpr(
        "uf", "nivel", "regiao_codigo", "regiao_nome", "valor AS populacao", "unidade"
    )
