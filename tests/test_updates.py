"""Tests that incremental table updates match a full rebuild, even when rerun or interrupted."""

import itertools
import math
import re
from collections import Counter, defaultdict
from datetime import date, datetime

import pytest

from routebeat import DEFAULT_WINDOW, Period
from routebeat.models import Warehouse
from routebeat.plans import queries, readings, rolling
from routebeat.sinks.tables import MONTH_COLUMN
from tests.support import by_hand
from tests.support.tables import assert_rows, read_rows, write_inputs


def get_data_file_mtimes(output_dir):
    return {
        path: path.stat().st_mtime_ns
        for path in output_dir.glob("*/load_no=*/**/part-*")
    }


def count_rows_by_feed(rows):
    counts = defaultdict(Counter)
    for row in rows:
        counts[row["feed_id"]][tuple(row.values())] += 1
    return counts


def get_expected_merge_rows(data_dir):
    after = {
        name: count_rows_by_feed(rows)
        for name, rows in by_hand.merged_tables(data_dir).items()
    }
    before = {name: count_rows_by_feed(read_rows(data_dir, name)) for name in after}
    stored_feeds = {feed for feeds in before.values() for feed in feeds}
    updated_feeds = set(by_hand.editions(data_dir))
    for feed, name in itertools.product(stored_feeds | updated_feeds, after):
        old, new = before[name][feed], after[name][feed]
        change = (
            "kept"
            if feed not in updated_feeds
            else "replaced" if feed in stored_feeds else "added"
        )
        yield feed, name.removeprefix("gtfs_"), change, *(
            rows.total() for rows in (old, new, new - old, old - new)
        )


def test_rolling_window_writes_one_month_and_matches_full_rebuild(
    spark, sample_dir, tmp_path
):
    for _ in range(2):
        queries.roll_fact_window(spark, sample_dir, str(tmp_path))
    store = rolling.fact_store(spark, str(tmp_path))
    assert store.live_loads() == [0, 1]
    assert [
        path.name for path in tmp_path.glob("fct_route_day.loads/load_no=1/month*")
    ] == [f"{MONTH_COLUMN}=2026-06-01"]
    rebuilt_df = Warehouse.from_folder(
        spark, sample_dir, DEFAULT_WINDOW.rolled()
    ).fct_route_day
    assert_rows(store.read(rolling.FACT_TABLE).drop(MONTH_COLUMN), rebuilt_df.collect())


def test_second_roll_diffs_against_first_and_skips_expired_partitions(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path / "in",
        gtfs_calendar=[(1, "C", *"1111111", "20250101", "20261231")],
        gtfs_trips=[(1, "R", "C", "T")],
        gtfs_frequencies=[(1, "T", "06:00:00", "07:00:00", "1800")],
    )
    window = Period("2025-06-01", "2025-07-31")
    queries.roll_fact_window(spark, data_dir, f"{tmp_path}/out", window)
    assert_rows(
        queries.roll_fact_window(spark, data_dir, f"{tmp_path}/out", window.rolled()),
        [
            (1, 2025, 7, "removed", 31, 0, 0),
            (1, 2025, 8, "kept", 31, 31, 62),
            (1, 2025, 9, "added", 0, 30, 60),
        ],
    )
    store = rolling.fact_store(spark, f"{tmp_path}/out")
    assert {
        path.split("/")[-2][-10:]
        for path in store.read(rolling.FACT_TABLE).inputFiles()
    } == {"2025-08-01", "2025-09-01"}
    assert [path[-10:] for path in store.obsolete_paths()] == [
        "2025-06-01",
        "2025-07-01",
    ]


def test_single_day_upsert_prunes_to_one_month_partition(spark, tmp_path, capsys):
    def make_readings_df(*rows):
        full_rows = [("A1", day, "0000 UTC", *rest, 9.0) for day, *rest in rows]
        return spark.createDataFrame(full_rows, readings.READING_SCHEMA)

    store = readings.reading_store(spark, str(tmp_path))
    june = date(2025, 6, 9)
    july = date(2025, 7, 9)
    readings.upsert(
        store,
        make_readings_df(
            (june, datetime(2025, 8, 1), 1.0), (july, datetime(2025, 8, 1), 1.0)
        ),
    )
    correction_df = make_readings_df((july, datetime(2025, 8, 2), 2.0))
    readings.find_readings_to_upsert(store, correction_df).explain("formatted")
    assert re.search(
        rf"PartitionFilters: .*{MONTH_COLUMN}#\d+ = 2025-07-01", capsys.readouterr().out
    )
    for _ in range(2):
        readings.upsert(store, correction_df)
    assert store.live_loads() == [0, 1]
    assert_rows(
        store.read(readings.READINGS_TABLE).select("data", "precipitacao_mm"),
        [(june, 1.0), (july, 2.0)],
    )


@pytest.mark.parametrize("few_station_days", [0, 100])
def test_large_and_small_upserts_handle_duplicates_and_nulls_identically(
    spark, tmp_path, monkeypatch, few_station_days
):
    def make_readings_df(*rows):
        return spark.createDataFrame(
            [("A1", date(2025, 6, 9), *row) for row in rows], readings.READING_SCHEMA
        )

    monkeypatch.setattr(readings, "FEW_STATION_DAYS", few_station_days)
    store = readings.reading_store(spark, str(tmp_path))
    early = datetime(2025, 7, 1)
    late = datetime(2025, 7, 2)
    duplicates = [("01", early, 1.0, None)] * 2
    initial_df = make_readings_df(
        *duplicates,
        ("02", early, 1.0, 9.0),
        ("03", late, 1.0, 9.0),
        ("04", early, None, 9.0),
    )
    corrections = [
        ("02", late, None, None),
        ("03", early, 5.0, 9.0),
        ("04", early, 0.0, 8.0),
    ]
    incoming_df = make_readings_df(*duplicates, *corrections, ("", late, None, None))
    for batch_df in (
        make_readings_df(),
        initial_df,
        incoming_df,
        incoming_df,
        make_readings_df(),
    ):
        readings.upsert(store, batch_df)
    assert store.live_loads() == [0, 1]
    assert_rows(
        readings.upsert_report(
            store.read(readings.READINGS_TABLE), initial_df, incoming_df
        ).drop("estacao", "data"),
        [
            ("01", 1.0, None, 4, "kept"),
            ("02", None, None, 2, "updated"),
            ("03", 1.0, 9.0, 2, "kept"),
            ("04", 0.0, 8.0, 2, "updated"),
            ("", None, None, 1, "inserted"),
        ],
    )
