"""Tests that stop wait times are the same whether a feed is processed in one task or partitioned across many."""

import re

import pytest

from routebeat.analytics.queries import stop_waits
from tests.support.tables import assert_rows, run_reference_sql, write_inputs

# Synthetic timetable with duplicate rows, missing IDs and unparseable times.
STOP_TIMES = [
    *[("t", None, "10:00:00", "P", "1")] * 2,
    ("t", None, "10:05:00", "Q", "2"),
    ("t", None, "09:00:00", None, "3"),
    ("t", None, "soon", "R", "4"),
    ("u", None, "0:00:00", "Q", "1"),
    ("u", None, "0:07:00", "", "2"),
    (None, None, "0:00:00", "Q", "1"),
]
TRIPS = [
    *[("A", "all", "t")] * 2,
    ("B", "all", "u"),
    ("B", None, "u"),
    ("C", "all", None),
]
FREQUENCIES = [
    *[("u", "23:00:00", "25:00:00", "3600")] * 2,
    ("u", "9:00:00", None, "60"),
    (None, "1:00:00", "2:00:00", "60"),
]


def write_gtfs_inputs(data_dir, n_feeds, extra_stop_times=()):
    feeds = range(n_feeds)
    per_feed_windows = [
        (feed, "t", "07:40:00", "12:40:00", str(600 + feed)) for feed in feeds
    ]
    return write_inputs(
        data_dir,
        gtfs_calendar=[
            (feed, "all", *"1111111", "20260101", "20261231") for feed in feeds
        ],
        gtfs_trips=[(feed, *trip) for feed in feeds for trip in TRIPS],
        gtfs_frequencies=[
            *per_feed_windows,
            *((feed, *window) for feed in feeds for window in FREQUENCIES),
        ],
        gtfs_stop_times=[
            *extra_stop_times,
            *((feed, *stop_time) for feed in feeds for stop_time in STOP_TIMES),
        ],
    )


@pytest.mark.parametrize("n_feeds", [0, 1, 40])
def test_matches_reference_sql_with_duplicate_and_incomplete_rows(
    spark, tmp_path, n_feeds
):
    data_dir = write_gtfs_inputs(tmp_path, n_feeds)
    assert_rows(stop_waits(spark, data_dir), run_reference_sql("stop_waits", data_dir))


def test_small_feeds_shuffle_each_join_input_once_and_never_the_output(
    spark, tmp_path, capsys
):
    stop_waits(spark, write_gtfs_inputs(tmp_path, 40)).explain("formatted")
    exchanges = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert len(exchanges) == 2
    assert not any(
        "stop_id#" in columns and "headway_secs#" in columns for columns in exchanges
    )


def test_skewed_feed_is_partitioned_by_stop_and_slice(spark, tmp_path, capsys):
    hub_stop_times = [
        (7, "t", None, f"10:{seq // 60:02}:{seq % 60:02}", "hub", str(seq))
        for seq in range(300)
    ]
    data_dir = write_gtfs_inputs(tmp_path, 40, hub_stop_times)
    waits_df = stop_waits(spark, data_dir)
    waits_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "Not(EqualTo(feed_id,7))" in plan
    assert re.search(r"hashpartitioning\(feed_id#\d+L, stop_id#\d+, slice#", plan)
    assert_rows(waits_df, run_reference_sql("stop_waits", data_dir))
