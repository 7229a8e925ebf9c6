"""The daily network supply mart and the route summary mart, both aggregated from runs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from routebeat.functions import is_weekend, named, rounded
from routebeat.models.calendars import runs_to_days
from routebeat.models.dimensions import STATION_DAY_KEY, day_attributes
from routebeat.models.supply import ROUTE_KEY, RUN_COLUMNS
from routebeat.operators.joins import lookup_join

STOP_KEY = ("feed_id", "stop_id")
DAILY_WEATHER_COLUMNS = ("precipitacao_total_mm", "temperatura_media_c", "choveu")
ROUTE_MART_SCHEMA = (
    "feed_id bigint, route_id string, dias_operados bigint, media_viagens_dia double, media_viagens_dia_util double, "
    "media_viagens_fim_semana double, headway_med_min double, total_viagens_periodo bigint"
)


def daily_mean(value: str, condition: str = "true") -> str:
    """Return a SQL aggregate for the mean of `value` over runs matching `condition`, weighted by `n_days`."""
    weight = f"if({condition} AND {value} IS NOT NULL, n_days, NULL)"
    return f"sum(double({value}) * {weight}) / sum({weight})"


def network_days(runs: DataFrame) -> DataFrame:
    """Aggregate departures, active routes, mean headway and fact row count per feed and day.

    Routes that share a run are pre-aggregated before the run is exploded into dates.
    """
    aggregates = {
        "total_viagens": "sum(n_viagens)",
        "n_linhas_ativas": "count(route_id)",
        "n_fact_rows": "count(*)",
        "headway_sum": "sum(headway_med_min)",
        "n_headways": "count(headway_med_min)",
    }
    return (
        runs_to_days(runs.groupBy("feed_id", *RUN_COLUMNS).agg(*named(**aggregates)))
        .groupBy("feed_id", "data")
        .agg(*named(**{name: f"sum({name})" for name in aggregates}))
        .selectExpr(
            "feed_id",
            "data",
            *day_attributes(
                "ano", "mes", "iso_dia_semana", "dia_semana", "fim_de_semana"
            ),
            "total_viagens",
            "n_linhas_ativas",
            f"{rounded('try_divide(headway_sum, n_headways)', 2)} AS headway_med_min",
            "n_fact_rows",
        )
    )


def with_station(feed_days: DataFrame, feeds: DataFrame) -> DataFrame:
    """Add the feed's weather station `estacao` to each feed-day row. It is null for unregistered feeds."""
    return feed_days.join(feeds.select("feed_id", "estacao"), "feed_id", "left")


def build_daily_supply_mart(
    feed_days: DataFrame, feeds: DataFrame, weather: DataFrame
) -> DataFrame:
    """Left-join daily network supply to the weather at each feed's station, keeping days without weather data."""
    supply = feed_days.drop("n_fact_rows")
    return lookup_join(
        with_station(supply, feeds), weather, STATION_DAY_KEY, "left"
    ).select(*supply.columns, *DAILY_WEATHER_COLUMNS)


def build_route_supply_mart(runs: DataFrame) -> DataFrame:
    """Summarize each route: days in service, mean departures by day type, mean headway and total departures."""
    weekend = is_weekend("first_date")
    return runs.groupBy(*ROUTE_KEY).agg(
        *named(
            dias_operados="sum(n_days)",
            media_viagens_dia=rounded(daily_mean("n_viagens"), 1),
            media_viagens_dia_util=rounded(
                daily_mean("n_viagens", f"NOT {weekend}"), 1
            ),
            media_viagens_fim_semana=rounded(daily_mean("n_viagens", weekend), 1),
            headway_med_min=rounded(daily_mean("headway_med_min"), 1),
            total_viagens_periodo="sum(n_viagens * n_days)",
        )
    )


def stop_passages(stop_times: DataFrame) -> DataFrame:
    """Count the `stop_times` rows per stop as `n_passagens`."""
    return (
        stop_times.filter("stop_id IS NOT NULL")
        .groupBy(*STOP_KEY)
        .agg(*named(n_passagens="count(*)"))
    )
