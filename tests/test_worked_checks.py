"""Tests for data quality checks on small synthetic inputs, with hand-computed results for nulls, duplicates and ties."""

import json
from datetime import date, datetime

from routebeat import Period
from routebeat.quality import queries
from tests.support.tables import assert_rows, write_inputs

DAILY_SERVICE = (*"1111111", "20250101", "20251231")
RECEIVED_AT = datetime(2025, 7, 1)


def june_date(day):
    return date(2025, 6, day)


def make_weather_reading(station, day, hour="0000 UTC", rain=0.0):
    return june_date(day), hour, station, "SP", rain, None, RECEIVED_AT


def test_unique_check_compares_raw_keys_within_each_feed(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        gtfs_stops=[
            *[(1, "S", None), (1, None)] * 2,
            (1, "S", "Park"),
            (1, "s"),
            (1, "S "),
            (2, "S"),
        ],
        gtfs_routes=[(1, "R", "One"), (1, "R", "One")],
        gtfs_stop_times=[
            (1, "T", None, None, stop, seq)
            for stop, seq in zip("ABCDE", ("1", "1", "01", None, None))
        ],
        gtfs_frequencies=[(1, "T", "5:00:00"), (1, "T", "05:00:00")],
    )
    expected = [
        (1, "stops", "S", 3, 2),
        (1, "routes", "R", 2, 1),
        (1, "stop_times", "T-1", 2, 2),
    ]
    assert_rows(queries.dq_unique_keys(spark, data_dir), expected)


def test_not_null_check_runs_after_casting(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        gtfs_stops=[(1, None), (1, None), (1, ""), (1, " "), (2, "S")],
        gtfs_stop_times=[
            (1, trip, None, None, "S", seq)
            for trip, seq in [("T", "first"), (None, "2"), ("T", None)]
        ],
        gtfs_frequencies=[
            (1, "T", None, None, "600.5"),
            (1, "T", "06:00:00", None, "often"),
        ],
    )
    assert_rows(
        queries.dq_not_null(spark, data_dir),
        [
            (1, "stops", "stop_id", 2, 4),
            (1, "stop_times", "stop_time_id", 2, 3),
            (1, "stop_times", "trip_id", 1, 3),
            (1, "stop_times", "stop_sequence", 2, 3),
            (1, "frequencies", "frequency_id", 1, 2),
            (1, "frequencies", "headway_secs", 1, 2),
        ],
    )


def test_reports_orphaned_foreign_keys_and_failure_totals(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        feeds=[(1, None, "W"), (3, None, "W")],
        gtfs_routes=[(1, "R"), (1, "R"), (1, None), (2, "r"), (3, "R")],
        gtfs_calendar=[(1, "C", *DAILY_SERVICE), (2, "C", *DAILY_SERVICE)],
        gtfs_trips=[
            *[
                (1, "R", "C ", "a"),
                (1, "r", "C", "b"),
                (1, "r", None, "c"),
                (1, None, "C", "d"),
            ],
            (2, "r", "C", "a"),
        ],
        weather_hours=[make_weather_reading("W", 2, rain=None)],
    )
    window = Period(june_date(2), june_date(3))
    assert_rows(
        queries.dq_relationships(spark, data_dir, window),
        [
            (1, "trips.route_id", "r", 2),
            (1, "trips.service_id", "C ", 1),
            (1, "fact.route_id", "r", 2),
            (1, "fact.data", "2025-06-03", 2),
            (2, "fact.data", "2025-06-02", 1),
            (2, "fact.data", "2025-06-03", 1),
        ],
    )
    failures = {1: (1, 3, 7, 0), 2: (0, 0, 2, 0), 3: (0, 0, 0, 0)}
    check_types = ("unique", "not_null", "relationships", "weather")
    expected = [
        (feed, *result, feed == 3)
        for feed in failures
        for result in zip(check_types, failures[feed])
    ]
    assert_rows(queries.dq_report(spark, data_dir, window=window), expected)


def test_context_checks_count_duplicate_and_null_weather_and_population_keys(
    spark, tmp_path
):
    municipalities = [
        {},
        {"D1C": "1", "V": "5"},
        {"D1C": "1", "V": "6"},
        {"D1C": "1"},
        {"D1C": "01"},
        {"V": "7"},
    ]
    data_dir = write_inputs(
        tmp_path,
        weather_hours=[
            *[make_weather_reading("W", 2)] * 3,
            *[make_weather_reading("W", 2, None)] * 2,
            make_weather_reading("W", 3),
            make_weather_reading("", 2),
        ],
        population_payloads=[(1, "SP", RECEIVED_AT, json.dumps(municipalities))],
    )
    expected = [
        ("weather", "W", 6, 2, 1, False),
        ("weather", "", 1, 0, 0, True),
        ("population", "SP", 5, 1, 1, False),
    ]
    assert_rows(queries.dq_context_checks(spark, data_dir), expected)


def test_windows_are_classified_by_first_fault_and_adjacent_windows_do_not_overlap(
    spark, tmp_path
):
    hour = ("06:00:00", "07:00:00", "600")
    next_hour = ("07:00:00", "08:00:00", "600")
    invalid = [
        ("6:00", "05:00:00", "0"),
        ("07:00:00", "06:00:00", "0"),
        ("07:00:00", "06:00:00", "60"),
    ]
    overlapping = [hour, hour, ("06:30:00", "07:30:00", "60")]
    windows = {
        "clean": [hour, next_hour],
        "twice": overlapping,
        "bad": invalid,
        None: invalid,
    }
    data_dir = write_inputs(
        tmp_path,
        gtfs_frequencies=[
            (1, trip, *window) for trip in windows for window in windows[trip]
        ],
    )
    expected = [(1, "twice", 3, 0, 0, 0, 5400, 5400), (1, "bad", 3, 1, 1, 1, 0, 0)]
    assert_rows(queries.frequency_window_faults(spark, data_dir), expected)


def test_coverage_gaps_merge_null_precipitation_days_with_missing_days(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        feeds=[(1, None, "W"), (2, None, "W"), (3, None, "silent"), (4, None, None)],
        weather_hours=[
            make_weather_reading("W", 1),
            make_weather_reading("W", 2, rain=None),
            make_weather_reading("W", 4),
            make_weather_reading("", 20),
        ],
    )
    assert_rows(
        queries.weather_coverage_gaps(
            spark, data_dir, Period(june_date(1), june_date(5))
        ),
        [
            ("W", june_date(2), june_date(3), 2, 1, 2),
            ("W", june_date(5), june_date(5), 1, 1, 2),
            ("silent", june_date(1), june_date(5), 5, 5, 1),
            ("", june_date(1), june_date(5), 5, 5, 0),
        ],
    )
