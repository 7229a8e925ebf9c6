"""Tests for graph metrics against brute-force reference implementations."""

import itertools
import random
from collections import Counter, defaultdict

import pytest

from routebeat.analytics import connectivity, queries
from routebeat.models import Warehouse
from tests.support.tables import assert_rows, read_rows, run_reference_sql, write_inputs


def calls_by_feed(data_dir):
    stop_times = defaultdict(list)
    for row in run_reference_sql("stg_stop_times", data_dir):
        if row["stop_id"] is not None:
            stop_times[row["feed_id"]].append(
                (row["trip_id"], row["stop_sequence"], row["stop_id"])
            )
    return stop_times.items()


def reference_distances(origin, hyperedges):
    """Return the BFS distance from the origin to each reachable stop. Each hyperedge is a set of stops."""
    distances, frontier = {origin: 0}, {origin}
    for distance in itertools.count(1):
        frontier = {
            stop
            for edge in hyperedges
            if not edge.isdisjoint(frontier)
            for stop in edge
        } - distances.keys()
        if not frontier:
            return distances
        distances.update(dict.fromkeys(frontier, distance))


def expected_components(data_dir):
    for feed, stop_times in calls_by_feed(data_dir):
        stops_by_trip = defaultdict(set)
        for trip, _, stop in stop_times:
            stops_by_trip[trip].add(stop)
        stops_by_trip.pop(None, None)
        unvisited, components = set().union(*stops_by_trip.values()), []
        while unvisited:
            components.append(
                sorted(reference_distances(min(unvisited), stops_by_trip.values()))
            )
            unvisited -= set(components[-1])
        largest = max(components, key=len, default=None)
        yield from (
            (feed, stop, stops[0], len(stops), stops is largest)
            for stops in components
            for stop in stops
        )


def expected_boardings(data_dir):
    routes_by_trip = defaultdict(set)
    for row in read_rows(data_dir, "gtfs_trips"):
        if row["trip_id"] is not None and row["route_id"] is not None:
            routes_by_trip[row["feed_id"], row["trip_id"]].add(row["route_id"])
    for feed, stop_times in calls_by_feed(data_dir):
        passage_counts, stops_by_route = Counter(
            stop for _, _, stop in stop_times
        ), defaultdict(set)
        for trip, _, stop in stop_times:
            for route in routes_by_trip[feed, trip]:
                stops_by_route[route].add(stop)
        hub = max(sorted(passage_counts), key=passage_counts.get)
        boardings = reference_distances(hub, stops_by_route.values())
        yield from ((feed, stop, hub, boardings.get(stop)) for stop in passage_counts)


def expected_importance(data_dir, iterations=20):
    for feed, stop_times in calls_by_feed(data_dir):
        stop_times = sorted(
            {stop_time for stop_time in stop_times if None not in stop_time}
        )
        edges = [
            (a[2], b[2])
            for a, b in itertools.pairwise(stop_times)
            if a[0] == b[0] and a[2] != b[2]
        ]
        stops, out_weight = {stop for _, _, stop in stop_times}, Counter(
            source for source, _ in edges
        )
        score = {stop: 1 / len(stops) for stop in stops}
        for _ in range(iterations):
            dangling_mass = sum(score[stop] for stop in stops if not out_weight[stop])
            contributions = {stop: dangling_mass / len(stops) for stop in stops}
            for source, target in edges:
                contributions[target] += score[source] / out_weight[source]
            score = {
                stop: 0.15 / len(stops) + 0.85 * contributions[stop] for stop in stops
            }
        yield from ((feed, stop, out_weight[stop], score[stop]) for stop in stops)


def test_components(spark, data_dir):
    assert_rows(
        queries.stop_network_components(spark, data_dir), expected_components(data_dir)
    )


def test_boardings(spark, data_dir):
    assert_rows(
        queries.transfers_from_hub(spark, data_dir), expected_boardings(data_dir)
    )


def test_importance(spark, data_dir):
    assert_rows(queries.stop_importance(spark, data_dir), expected_importance(data_dir))


@pytest.fixture(scope="module")
def uneven_dir(tmp_path_factory):
    """Write a tiny feed and a larger one with a long chain, a long trip, a hub, an isolated stop and null IDs."""
    chain = [f"S{i:02}" for i in random.Random(3).sample(range(40), 40)]
    trips = [
        *itertools.pairwise(chain),
        ("lone",),
        "xyxxzyxzzyxz",
        *(("hub", end) for end in "abcx"),
    ]
    stop_times = [
        (1, f"T{i}", None, None, stop, str(j))
        for i, trip in enumerate(trips)
        for j, stop in enumerate(trip)
    ]
    stop_times += [
        stop_times[0],
        (1, None, None, None, "nowhere", "1"),
        (1, "T0", None, None, None, "9"),
    ]
    stop_times += [(2, "T0", None, None, stop, str(j)) for j, stop in enumerate("ab")]
    trip_rows = [
        (feed, f"R{i}", "C", f"T{i}") for feed in (1, 2) for i in range(len(trips))
    ]
    trip_rows += [(1, "shared", "C", f"T{i}") for i in (39, 40)]
    return write_inputs(
        tmp_path_factory.mktemp("uneven"),
        gtfs_stop_times=stop_times,
        gtfs_trips=trip_rows,
    )


def test_components_with_long_chain(spark, uneven_dir):
    assert_rows(
        queries.stop_network_components(spark, uneven_dir),
        expected_components(uneven_dir),
    )


def test_boardings_with_hub_and_spokes(spark, uneven_dir):
    assert_rows(
        queries.transfers_from_hub(spark, uneven_dir), expected_boardings(uneven_dir)
    )


def test_importance_when_iterations_end_between_checkpoints(spark, uneven_dir):
    stop_times = Warehouse.from_folder(spark, uneven_dir).stg_stop_times
    assert_rows(
        connectivity.importance(stop_times, iterations=7),
        expected_importance(uneven_dir, 7),
    )


@pytest.fixture(scope="module")
def tangled_dir(tmp_path_factory):
    """Write a feed whose trip IDs map to many routes, with overlapping route sets and stop sets."""
    rng = random.Random(4)
    trips = [f"T{i}" for i in range(12)]
    return write_inputs(
        tmp_path_factory.mktemp("tangled"),
        gtfs_calendar=[(1, "C", *"1111111", "20250101", "20261231")],
        gtfs_frequencies=[
            (1, trip, "06:00:00", "07:00:00", "600") for trip in trips[1:]
        ],
        gtfs_trips=[
            (1, f"R{rng.randrange(60)}", "C", trip)
            for trip in trips
            for _ in range(rng.choice([1, 2, 15]))
        ],
        gtfs_stop_times=[
            (1, trip, None, None, f"S{rng.randrange(25)}", "1")
            for trip in trips
            for _ in range(4)
        ],
    )


def test_trips_mapped_to_multiple_routes(spark, tangled_dir):
    assert_rows(
        queries.transfers_from_hub(spark, tangled_dir), expected_boardings(tangled_dir)
    )
    assert_rows(
        queries.stop_service_level(spark, tangled_dir),
        run_reference_sql("stop_service_level", tangled_dir),
    )


def test_boardings_when_frontier_exceeds_broadcast_limit(
    spark, tangled_dir, monkeypatch
):
    monkeypatch.setattr("routebeat.operators.graphs.MAX_BROADCAST_ROWS", 2)
    assert_rows(
        queries.transfers_from_hub(spark, tangled_dir), expected_boardings(tangled_dir)
    )
