"""Dimension tables of the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routebeat.functions import is_weekend, iso_weekday, label, literal, named
from routebeat.models.calendars import merge_spans, runs_to_days, spans_to_runs
from routebeat.period import Period

# Display names of the GTFS route types.
MODE_NAMES = {0: "Bonde/Tram", 1: "Metrô", 2: "Trem", 3: "Ônibus"}

DAY_ATTRIBUTES = {
    "ano": "year(data)",
    "mes": "month(data)",
    "dia": "day(data)",
    "iso_dia_semana": iso_weekday("data"),
    "dia_semana": "date_format(data, 'EEEE')",
    "nome_mes": "date_format(data, 'MMMM')",
    "fim_de_semana": is_weekend("data"),
}

STATION_DAY_KEY = ("estacao", "data")


def day_attributes(*names: str) -> list[str]:
    """Return SQL that derives the named calendar attributes from `data`, avoiding a join to the time dimension."""
    return [f"{DAY_ATTRIBUTES[name]} AS {name}" for name in names]


def date_spine(spark: SparkSession, window: Period) -> DataFrame:
    """Return one row per day in the window, with the date in `data`."""
    return spark.range(window.n_days, numPartitions=1).selectExpr(
        f"date_add({literal(window.start)}, int(id)) AS data"
    )


def build_dim_time(spans: DataFrame, window: Period) -> DataFrame:
    """Build the time dimension: one row per day in the window, with calendar attributes and the active feed count."""
    feed_counts = (
        runs_to_days(spans_to_runs(merge_spans(spans, ["feed_id"])))
        .groupBy("data")
        .count()
    )
    days = date_spine(spans.sparkSession, window).join(feed_counts, "data", "left")
    return days.selectExpr(
        "data", *day_attributes(*DAY_ATTRIBUTES), "coalesce(count, 0) AS n_feeds"
    )


def build_dim_route(routes: DataFrame) -> DataFrame:
    """Add the mode name to staged routes, falling back to the route type code for unmapped types."""
    return routes.selectExpr(
        "*", f"{label('route_type', MODE_NAMES, 'string(route_type)')} AS modo"
    )


def aggregate_daily_weather(readings: DataFrame) -> DataFrame:
    """Aggregate precipitation and temperature per station and day. Missing measures are null, not zero."""
    return readings.groupBy(*STATION_DAY_KEY).agg(
        *named(
            precipitacao_total_mm="sum(precipitacao_mm)",
            temperatura_media_c="avg(temperatura_c)",
            temperatura_min_c="min(temperatura_c)",
            temperatura_max_c="max(temperatura_c)",
            horas_observadas="count(*)",
        )
    )


def with_rain_flag(daily_weather: DataFrame) -> DataFrame:
    """Add the rain flag `choveu`, which is null for days without precipitation data."""
    return daily_weather.selectExpr("*", "precipitacao_total_mm > 0 AS choveu")
