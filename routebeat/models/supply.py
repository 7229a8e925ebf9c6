"""Core supply metrics: scheduled departures and headway, per trip pattern and per route and day.

A frequency window represents `duration / headway` departures on each day that its trip operates. A route's supply
varies only by weekday and at the start and end dates of its calendars, so it is computed once per run
(see `calendars`), which takes far fewer rows than a daily grain. The fact table explodes these runs by date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from routebeat.functions import day_key, iso_weekday, named, rounded
from routebeat.models.calendars import (
    SERVICE_KEY,
    SPAN_COLUMNS,
    merge_spans,
    split_runs_by_month,
    runs_to_days,
    spans_to_runs,
)
from routebeat.operators.joins import shuffled_join
from routebeat.operators.ordering import over
from routebeat.operators.unions import union_all
from routebeat.session import get_shuffle_partitions
from routebeat.sinks.tables import MONTH_COLUMN, with_month

TRIP_KEY = ("feed_id", "trip_id")
ROUTE_KEY = ("feed_id", "route_id")
RUN_COLUMNS = ("first_date", "n_days")

FACT_SCHEMA = (
    "feed_id bigint, route_id string, data date, viagem_dia_sk string, iso_dia_semana int, n_viagens bigint, "
    "headway_med_min double, paradas_por_viagem_med double, n_padroes bigint"
)
SUPPLY_WEIGHTS = ("partidas_dia", "headway_med_secs * partidas_dia AS headway_weight")


def pattern_departures(trips: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Return every trip row with its daily departures and mean headway, weighted by frequency window duration.

    Windows without a positive headway or with an unparseable start or end time are ignored.
    """
    trip_metrics = (
        frequencies.selectExpr(
            "*", "if(headway_secs > 0, double(end_secs - start_secs), NULL) AS duration"
        )
        .groupBy(*TRIP_KEY)
        .agg(
            *named(
                departures="sum(try_divide(duration, headway_secs))",
                headway_med_secs="if(sum(duration) > 0, sum(duration * headway_secs) / sum(duration), NULL)",
            )
        )
    )
    return shuffled_join(trips, trip_metrics, TRIP_KEY, "left").selectExpr(
        *TRIP_KEY,
        "route_id",
        "service_id",
        "coalesce(departures, 0D) AS partidas_dia",
        "headway_med_secs",
    )


def with_stop_counts(patterns: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Add `n_paradas`, the number of stop times in each trip pattern."""
    return shuffled_join(
        patterns, stop_times.groupBy(*TRIP_KEY).count(), TRIP_KEY, "left"
    ).selectExpr(
        *TRIP_KEY,
        "route_id",
        "service_id",
        "coalesce(count, 0) AS n_paradas",
        "partidas_dia",
        "headway_med_secs",
    )


def _per_departure(weight: str) -> str:
    return f"if(round(partidas_dia, 6) = 0, NULL, try_divide({weight}, partidas_dia))"


def _sum_by_run(spans: DataFrame) -> DataFrame:
    """Sum the measures of each route's possibly overlapping spans into disjoint runs."""
    measures = [
        column for column in spans.columns if column not in (*ROUTE_KEY, *SPAN_COLUMNS)
    ]
    over_route = over(ROUTE_KEY)
    boundaries = f"array_union(collect_set(first_day) {over_route}, collect_set(date_add(last_day, 1)) {over_route})"
    segment_indices = "sequence(int(array_position(cuts, first_day)), int(array_position(cuts, last_day + 1)) - 1)"
    # Pre-aggregate so a task receives only a route's distinct spans, regardless of trip count. The explicit
    # partition count stops AQE from coalescing partitions that look small until they are exploded by date.
    segments = (
        spans.groupBy(*ROUTE_KEY, *SPAN_COLUMNS)
        .agg(*named(**{measure: f"sum({measure})" for measure in measures}))
        .repartition(get_shuffle_partitions(spans.sparkSession), *ROUTE_KEY)
        .selectExpr("*", f"sort_array({boundaries}) AS cuts")
        .selectExpr("*", f"explode({segment_indices}) AS cut_no")
        .selectExpr(
            *ROUTE_KEY,
            "cuts[cut_no - 1] AS first_day",
            "cuts[cut_no] - 1 AS last_day",
            "weekly",
            *measures,
        )
    )
    return (
        spans_to_runs(segments)
        .groupBy(*ROUTE_KEY, *RUN_COLUMNS)
        .agg(*named(**{measure: f"sum(times * {measure})" for measure in measures}))
        .selectExpr(
            "* EXCEPT (headway_weight)",
            f"{_per_departure('headway_weight')} AS headway_med_secs",
        )
        .selectExpr(
            "*",
            f"bigint({rounded('partidas_dia')}) AS n_viagens",
            "headway_med_secs / 60 AS headway_med_min",
        )
    )


def supply_runs(patterns: DataFrame, services: DataFrame) -> DataFrame:
    """Return departures and departure-weighted headway per route and run. Spans in `services` must be disjoint."""
    pattern_spans = shuffled_join(patterns, services, SERVICE_KEY, spread_by="trip_id")
    return _sum_by_run(
        pattern_spans.selectExpr(*ROUTE_KEY, *SPAN_COLUMNS, *SUPPLY_WEIGHTS)
    )


def detailed_runs(
    patterns: DataFrame, trips: DataFrame, services: DataFrame
) -> DataFrame:
    """Return the `supply_runs` metrics plus stops per departure and the distinct pattern count.

    A trip ID listed under several services counts once per day, because its spans are merged before counting.
    """
    spans = shuffled_join(patterns, services, SERVICE_KEY, spread_by="trip_id")
    weights = spans.selectExpr(
        *ROUTE_KEY,
        *SPAN_COLUMNS,
        *SUPPLY_WEIGHTS,
        "n_paradas * partidas_dia AS stop_weight",
    )
    trip_spans = shuffled_join(
        trips.filter("trip_id IS NOT NULL"), services, SERVICE_KEY, spread_by="trip_id"
    )
    active_patterns = merge_spans(trip_spans, [*ROUTE_KEY, "trip_id"]).selectExpr(
        *ROUTE_KEY,
        "first_day",
        "last_day",
        "transform(weekly, times -> least(times, 1L)) AS weekly",
        "1L AS patterns",
    )
    return _sum_by_run(union_all([weights, active_patterns])).selectExpr(
        "* EXCEPT (stop_weight, patterns)",
        f"{_per_departure('stop_weight')} AS paradas_por_viagem_med",
        "coalesce(patterns, 0) AS n_padroes",
    )


def _expand_to_route_days(runs: DataFrame, *measures: str) -> DataFrame:
    return runs_to_days(runs).selectExpr(
        *ROUTE_KEY,
        "data",
        f"{day_key('route_id')} AS viagem_dia_sk",
        f"{iso_weekday('data')} AS iso_dia_semana",
        *measures,
        "paradas_por_viagem_med",
        "n_padroes",
    )


def unrounded_route_days(runs: DataFrame) -> DataFrame:
    """Expand detailed runs to one row per route and day, with fractional departures and headway in seconds."""
    return _expand_to_route_days(runs, "partidas_dia AS n_viagens", "headway_med_secs")


def fact(runs: DataFrame) -> DataFrame:
    """Expand detailed runs to one row per route and day, with rounded departures and headway in minutes."""
    return _expand_to_route_days(runs, "n_viagens", "headway_med_min")


def monthly_fact(runs: DataFrame) -> DataFrame:
    """Build the fact table from detailed runs, with its month partition column, range-partitioned for writing.

    Each task holds a range of routes from one or two months, which yields about one file per task and clusters
    each feed in a few files. The runs are shuffled before they are exploded by date.
    """
    partitioned_runs = split_runs_by_month(runs).repartitionByRange(
        get_shuffle_partitions(runs.sparkSession), MONTH_COLUMN, *ROUTE_KEY
    )
    return with_month(fact(partitioned_runs)).sortWithinPartitions(
        MONTH_COLUMN, *ROUTE_KEY, "data"
    )


def fact_as_runs(fact_df: DataFrame) -> DataFrame:
    """Convert a stored fact table to single-day runs."""
    return fact_df.selectExpr(
        *ROUTE_KEY, "data AS first_date", "1 AS n_days", "n_viagens", "headway_med_min"
    )
