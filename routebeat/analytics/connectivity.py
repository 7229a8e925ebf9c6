"""Graph analysis of each stop network: connected components, transfer counts and PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame

from routebeat.analytics import route_sets
from routebeat.functions import named
from routebeat.models.marts import STOP_KEY, stop_passages
from routebeat.models.supply import TRIP_KEY
from routebeat.operators import graphs
from routebeat.operators.joins import lookup_join, shuffled_join
from routebeat.operators.ordering import with_lead
from routebeat.workspace import materialize


def _stop_trip_links(stop_times: DataFrame, *extra_cols: str) -> DataFrame:
    return stop_times.selectExpr(
        "feed_id AS graph", "trip_id AS link", "stop_id AS node", *extra_cols
    ).dropna()


def _rename_nodes_to_stops(nodes: DataFrame) -> DataFrame:
    return nodes.withColumnsRenamed({"graph": "feed_id", "node": "stop_id"})


def find_stop_components(stop_times: DataFrame) -> DataFrame:
    """Return each stop's connected component: its id (the smallest stop id), its size and whether it is the largest."""
    labels = materialize(graphs.link_components(_stop_trip_links(stop_times)))
    sizes = labels.groupBy("graph", "component").agg(*named(component_size="count(*)"))
    largest_components = sizes.groupBy("graph").agg(
        *named(main="min_by(component, struct(-component_size, component))")
    )
    component_stats = lookup_join(
        sizes, largest_components, ["graph"], spread_by="component"
    )
    return _rename_nodes_to_stops(
        lookup_join(labels, component_stats, ["graph", "component"], spread_by="node")
    ).selectExpr(
        *STOP_KEY,
        "component AS component_id",
        "component_size",
        "component = main AS is_main",
    )


def count_boardings_from_hub(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """Count the boardings needed to reach each stop from the feed's busiest stop; null if unreachable."""
    stops = materialize(stop_passages(stop_times))
    hubs = stops.groupBy("feed_id").agg(
        *named(hub_stop_id="min_by(stop_id, struct(-n_passagens, stop_id))")
    )
    trip_routes = trips.select(*TRIP_KEY, "route_id").dropna().distinct()
    trip_route_sets = route_sets.assign_route_sets(trip_routes)
    stop_route_sets = (
        shuffled_join(stop_times, trip_route_sets, TRIP_KEY)
        .select(*STOP_KEY, "route_set")
        .dropna()
        .distinct()
    )
    origins = hubs.toDF(*graphs.NODE_KEY)
    memberships = materialize(stop_route_sets.toDF(*graphs.NODE_KEY, "part"))
    links = materialize(
        route_sets.get_set_members(trip_routes, trip_route_sets).toDF(
            "graph", "part", "link"
        )
    )
    distances = _rename_nodes_to_stops(
        graphs.link_distances(origins, memberships, links)
    )
    stops_with_distance = stops.join(distances.hint("merge"), list(STOP_KEY), "left")
    return shuffled_join(
        stops_with_distance, hubs, ["feed_id"], spread_by="stop_id"
    ).selectExpr(
        *STOP_KEY, "hub_stop_id", "if(stop_id = hub_stop_id, 0, distance) AS boardings"
    )


def importance(
    stop_times: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Compute each stop's PageRank within its feed, weighting edges between consecutive stops by traversal count."""
    stop_visits = _stop_trip_links(stop_times, "stop_sequence")
    hops = with_lead(
        stop_visits, graphs.LINK_KEY, ["stop_sequence", "node"], "node", "following"
    )
    # Self-loops get a null target so they don't count as edges.
    edges = hops.groupBy(
        *graphs.NODE_KEY, *named(target="nullif(following, node)")
    ).agg(*named(weight="count(*)"))
    return _rename_nodes_to_stops(graphs.page_rank(edges, damping, iterations))
