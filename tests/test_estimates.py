"""Tests for the error bounds of approximate aggregations and the compactness of service clusters."""

from collections import Counter

import numpy as np
import pytest

from routebeat.analytics import classes, queries
from tests.support.tables import assert_rows, read_rows, run_sql, run_reference_sql

EXACT_COUNTS_SQL = """
    SELECT
        feed_id,
        count(*) AS n_rows,
        count(DISTINCT (feed_id, stop_id)) FILTER (stop_id IS NOT NULL) AS n_stops,
        count(DISTINCT (feed_id, trip_id)) FILTER (trip_id IS NOT NULL) AS n_trips,
        count(DISTINCT (feed_id, stop_id, trip_id)) FILTER (stop_id || trip_id IS NOT NULL) AS n_pairs
    FROM gtfs_stop_times
    GROUP BY ROLLUP (feed_id)
"""


def test_approx_network_sizes_are_within_ten_percent(spark, data_dir):
    exact = {
        row["feed_id"]: row for row in run_sql(EXACT_COUNTS_SQL, data_dir).to_pylist()
    }
    estimates = queries.approx_network_size(spark, data_dir).collect()
    assert Counter(row.feed_id for row in estimates) == Counter(exact.keys())
    for row in estimates:
        assert row.n_rows == exact[row.feed_id]["n_rows"]
        for column in ("n_stops", "n_trips", "n_pairs"):
            assert row[column] == pytest.approx(exact[row.feed_id][column], rel=0.1)


def test_headway_quantile_rank_error_is_within_one_percent(spark, data_dir):
    route_days = [
        row
        for row in run_reference_sql("fct_route_day", data_dir)
        if row["headway_med_min"] is not None
    ]
    feed_ids, headways = (
        np.array([row[column] for row in route_days])
        for column in ("feed_id", "headway_med_min")
    )
    estimates = queries.approx_headway_quantiles(spark, data_dir).collect()
    assert Counter(row.feed_id for row in estimates) == Counter(
        {*feed_ids, None} if route_days else []
    )
    for row in estimates:
        values = headways if row.feed_id is None else headways[feed_ids == row.feed_id]
        assert row.n_route_days == len(values)
        for quantile, estimate in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            assert (values < estimate - 1e-9).sum() <= (quantile + 0.01) * len(
                values
            ) + 1
            assert (values <= estimate + 1e-9).sum() >= (quantile - 0.01) * len(
                values
            ) - 1


def test_busiest_stops_are_those_meeting_min_share(spark, data_dir):
    stop_times = read_rows(data_dir, "gtfs_stop_times")
    passage_counts = Counter(
        (row["feed_id"], row["stop_id"])
        for row in stop_times
        if row["stop_id"] is not None
    )
    total = passage_counts.total()
    for min_share in (0.0004, 0.01):
        expected = [
            (*stop, count, total)
            for stop, count in passage_counts.items()
            if count >= min_share * total
        ]
        assert_rows(queries.approx_busiest_stops(spark, data_dir, min_share), expected)


def test_service_clusters_are_compact(spark, data_root):
    input_dir = str(data_root / "sf0.01")
    routes = queries.route_service_classes(spark, input_dir).toPandas()
    mart_rows = [
        row
        for row in run_reference_sql("mart_supply_route", input_dir)
        if row["route_id"] is not None
    ]
    assert len(routes) == sum(
        row["media_viagens_dia"] > 0 and (row["headway_med_min"] or 0) > 0
        for row in mart_rows
    )
    points = (
        routes[list(classes.PROFILE_FEATURES)]
        / routes[list(classes.PROFILE_FEATURES)].std()
    )
    centroids = points.groupby(routes.class_no).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (sq_distances.argmin(axis=1) == routes.class_no).mean() >= 0.95
    assert (
        sq_distances[routes.index, routes.class_no].sum()
        <= ((points - points.mean()) ** 2).to_numpy().sum() / 2
    )


@pytest.mark.parametrize(
    "supplies", [[], [10, 10], [10, 10, 20, 40], [10] * 50 + [11, 12, 13, 10**9]]
)
def test_few_distinct_route_profiles_get_one_cluster_each(spark, supplies):
    schema = "feed_id long, route_id string, media_viagens_dia long, headway_med_min int, media_viagens_fim_semana int"
    mart_df = spark.createDataFrame(
        [(1, f"R{i}", supply, 10, None) for i, supply in enumerate(supplies)], schema
    )
    assignments = {
        (row.log_supply, row.class_no)
        for row in classes.cluster_routes_by_service(mart_df).collect()
    }
    assert sorted(class_no for _, class_no in assignments) == list(
        range(len(set(supplies)))
    )
