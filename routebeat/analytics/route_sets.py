"""Map stops to the routes that serve them, avoiding a many-to-many join of stops and routes on trip id.

A trip id should belong to one route, but a dirty feed may list it under thousands. To avoid that fan-out, stop times
are joined to a single route set key per trip, and sets are expanded into their routes only where needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from routebeat.functions import named
from routebeat.models.supply import TRIP_KEY
from routebeat.operators.joins import shuffled_join

ROUTE_SET_KEY = ("feed_id", "route_set")

# Aggregates over the distinct routes of a trip. Single-route trips on the same route share a route set key.
ROUTE_SET_AGGREGATES = {
    "route_set": "if(count(route_id) > 1, concat('trip ', trip_id), concat('route ', min(route_id)))",
    "n_routes": "count(route_id)",
}


def assign_route_sets(trip_routes: DataFrame, **aggregates: str) -> DataFrame:
    """Aggregate distinct (trip, route) pairs to one row per trip with `route_set`, `n_routes` and any `aggregates`."""
    return trip_routes.groupBy(*TRIP_KEY).agg(
        *named(**ROUTE_SET_AGGREGATES, **aggregates)
    )


def get_set_members(trip_routes: DataFrame, trip_sets: DataFrame) -> DataFrame:
    """Return the distinct routes of each route set in `trip_sets`."""
    return (
        shuffled_join(trip_routes, trip_sets, TRIP_KEY)
        .select(*ROUTE_SET_KEY, "route_id")
        .dropna()
        .distinct()
    )


def count_routes(
    group_sets: DataFrame, set_members: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count the distinct routes per group (e.g. per stop) as `n_linhas`, given distinct (group, route set) pairs.

    A group's largest set contributes its size directly. Only the other sets are expanded to find additional routes.
    """
    largest_sets = group_sets.groupBy(*keys).agg(
        *named(largest="max(struct(n_routes, route_set))")
    )
    other_sets = shuffled_join(group_sets, largest_sets, keys).filter(
        "route_set != largest.route_set"
    )
    expanded = shuffled_join(other_sets, set_members, ROUTE_SET_KEY).select(
        *keys, "largest.route_set", "route_id"
    )
    extra_routes = shuffled_join(
        expanded, set_members, [*ROUTE_SET_KEY, "route_id"], "left_anti"
    ).select(*keys, "route_id")
    partial_counts = largest_sets.select(*keys, "largest.n_routes").union(
        extra_routes.distinct().selectExpr(*keys, "1")
    )
    return partial_counts.groupBy(*keys).agg(
        *named(n_linhas="coalesce(sum(n_routes), 0)")
    )
