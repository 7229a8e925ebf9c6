"""Intraday supply. Trips are weighted by their number of service days per day type instead of exploded by date."""

from __future__ import annotations

from pyspark.sql import DataFrame

from routebeat.functions import is_weekend, named
from routebeat.models.calendars import SERVICE_KEY
from routebeat.models.supply import ROUTE_KEY, TRIP_KEY
from routebeat.operators.joins import shuffled_join

ROUTE_DAY_TYPE_KEY = [*ROUTE_KEY, "fim_de_semana"]
HAS_DEPARTURES = "headway_secs > 0 AND end_secs > start_secs"


def _count_trip_days(trips: DataFrame, service_days: DataFrame) -> DataFrame:
    """Count each trip's service `dates` by day type (working day or weekend), omitting zero counts."""
    return (
        shuffled_join(
            trips.filter("route_id IS NOT NULL"),
            service_days,
            SERVICE_KEY,
            spread_by="trip_id",
        )
        .selectExpr(
            *ROUTE_KEY,
            "trip_id",
            "stack(2, false, working_days, true, weekend_days) AS (fim_de_semana, dates)",
        )
        .filter("dates > 0")
    )


def _count_hourly_departures(frequencies: DataFrame) -> DataFrame:
    """Count each trip's departures by hour of day. Hours past midnight wrap around."""

    def cumulative_secs_in_hour(time_col: str) -> str:
        partial_day_secs = (
            f"greatest(0, least(3600, pmod({time_col}, 86400) - 3600 * hora))"
        )
        return f"(floor({time_col} / 86400) * 3600 + {partial_day_secs})"

    overlap_secs = f"{cumulative_secs_in_hour('end_secs')} - {cumulative_secs_in_hour('start_secs')}"
    first_hour = "floor(start_secs / 3600)"
    last_hour = "floor((end_secs - 1) / 3600)"
    hours = f"if({HAS_DEPARTURES}, sequence({first_hour}, least({last_hour}, {first_hour} + 23)), NULL)"
    return (
        frequencies.selectExpr("*", f"explode({hours}) AS service_hour")
        .selectExpr("*", "int(pmod(service_hour, 24)) AS hora")
        .groupBy(*TRIP_KEY, "hora")
        .agg(*named(departures=f"sum(({overlap_secs}) / headway_secs)"))
    )


def compute_hourly_supply(
    trips: DataFrame, frequencies: DataFrame, service_days: DataFrame, runs: DataFrame
) -> DataFrame:
    """Compute each route's mean departures by hour of day, for working days and weekends."""
    totals = (
        shuffled_join(
            _count_trip_days(trips, service_days),
            _count_hourly_departures(frequencies),
            TRIP_KEY,
        )
        .groupBy(*ROUTE_DAY_TYPE_KEY, "hora")
        .agg(*named(departures="sum(dates * departures)"))
    )
    day_counts = runs.groupBy(
        *ROUTE_KEY, *named(fim_de_semana=is_weekend("first_date"))
    ).agg(*named(n_dias="sum(n_days)"))
    return totals.join(day_counts.hint("merge"), ROUTE_DAY_TYPE_KEY).selectExpr(
        "* EXCEPT (departures)", "departures / n_dias AS partidas_media"
    )


def compute_service_span(
    trips: DataFrame, frequencies: DataFrame, service_days: DataFrame
) -> DataFrame:
    """Compute each route's service start and end times and its headway range, by day type."""
    agg_specs = {
        "first_secs": ("min", "start_secs"),
        "last_secs": ("max", "end_secs"),
        "best_headway_min": ("min", "headway_secs / 60"),
        "worst_headway_min": ("max", "headway_secs / 60"),
    }
    trip_spans = frequencies.groupBy(*TRIP_KEY).agg(
        *named(
            **{
                name: f"{agg_func}(if({HAS_DEPARTURES}, {expr}, NULL))"
                for name, (agg_func, expr) in agg_specs.items()
            }
        )
    )
    return (
        shuffled_join(
            _count_trip_days(trips, service_days),
            trip_spans.filter("first_secs IS NOT NULL"),
            TRIP_KEY,
        )
        .groupBy(*ROUTE_DAY_TYPE_KEY)
        .agg(
            *named(
                **{
                    name: f"{agg_func}({name})"
                    for name, (agg_func, _) in agg_specs.items()
                }
            )
        )
        .selectExpr("*", "(last_secs - first_secs) / 3600 AS span_hours")
    )
