"""Tests for physical plan properties that matter on a cluster but don't show in results on small data."""

import re

import pytest

from routebeat import workspace
from routebeat.demand.features import build_labelled_days
from routebeat.jobs import all_jobs
from routebeat.models import Warehouse
from routebeat.sources.tables import read_table
from tests.support.tables import configured


@pytest.fixture
def plan_of(capsys):
    def get_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


@pytest.fixture(scope="module")
def warehouse(spark, sample_dir):
    return Warehouse.from_folder(spark, sample_dir)


def test_models_avoid_nested_loop_joins_and_python_udfs(warehouse, plan_of):
    for model in warehouse.models:
        assert not re.search(
            "NestedLoop|Cartesian|Python|Arrow", plan_of(getattr(warehouse, model))
        ), model


def test_marts_do_not_scan_stop_times(warehouse, plan_of):
    assert "gtfs_stop_times" in plan_of(warehouse.fct_route_day)
    assert "gtfs_stop_times" not in plan_of(warehouse.mart_supply_daily) + plan_of(
        warehouse.mart_supply_route
    )


def test_route_days_are_never_shuffled(warehouse, plan_of):
    for df in (
        warehouse.fct_route_day,
        warehouse.mart_supply_daily,
        build_labelled_days(warehouse),
    ):
        shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan_of(df))
        assert shuffle_inputs and not any(
            "route_id#" in columns and " data#" in columns for columns in shuffle_inputs
        )


def test_scans_use_predicate_pushdown_and_column_pruning(warehouse, plan_of):
    assert "GreaterThanOrEqual(data,2025-06-01)" in plan_of(warehouse.dim_weather)
    assert "ReadSchema: struct<feed_id:bigint,trip_id:string>" in plan_of(
        warehouse.pattern_supply
    )


def test_top_routes_apply_partial_limit_before_shuffle(spark, sample_dir, plan_of):
    assert "row_number(), 10, Partial" in plan_of(
        all_jobs()["top_supply_routes"](spark, sample_dir)
    )


@pytest.fixture
def plans_of_job(spark, sample_dir, plan_of, monkeypatch):
    """Return a function that captures the plans of a job's result and every intermediate table it materializes."""

    def capture_plans(job_name):
        plans = []

        def spy_write_table(df, *args, original_write=workspace.write_table):
            plans.append(plan_of(df))
            return original_write(df, *args)

        monkeypatch.setattr(workspace, "write_table", spy_write_table)
        plans.append(plan_of(all_jobs()[job_name](spark, sample_dir)))
        return "".join(plans)

    return capture_plans


def test_hourly_supply_avoids_broadcast(plans_of_job):
    assert "BroadcastExchange" not in plans_of_job("route_hourly_supply")


def test_stop_waits_does_not_broadcast_or_explode_departures(plans_of_job):
    plans = plans_of_job("stop_waits")
    assert "BroadcastExchange" not in plans
    assert not re.search(r"explode\(.*, \[secs#\d+L?\]", plans)


def test_published_stop_map_ranks_stops_in_one_shuffle(spark, plans_of_job):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        shuffle_inputs = re.findall(
            r"\) Exchange\nInput .*", plans_of_job("published_stop_map")
        )
    assert sum("quiet#" in columns for columns in shuffle_inputs) == 1
    # Stops are shuffled three times: for the passage count join, the ranking and the map centre join.
    assert sum("stop_name#" in columns for columns in shuffle_inputs) == 3


def test_hub_bfs_broadcasts_only_within_row_limit(plans_of_job, monkeypatch):
    monkeypatch.setattr("routebeat.operators.graphs.MAX_BROADCAST_ROWS", 0)
    assert "BroadcastExchange" not in plans_of_job("transfers_from_hub")


def test_segment_supply_shuffles_stop_times_once(plans_of_job):
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput .*", plans_of_job("segment_supply")
    )
    assert (
        sum(
            "trip_id#" in columns and "stop_id#" in columns
            for columns in shuffle_inputs
        )
        == 1
    )


def test_orphaned_stop_and_trip_ids_are_detected_without_join(plans_of_job):
    assert "Join" not in plans_of_job("stop_time_faults")


def test_pagerank_iteration_shuffles_one_sum_and_no_node_names(plans_of_job):
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput .*", plans_of_job("stop_importance")
    )
    assert max(columns.count("sum#") for columns in shuffle_inputs) == 1
    assert not any(
        " node#" in columns and "flow" in columns for columns in shuffle_inputs
    )
