"""Tests for reports on dirty synthetic network data, with hand-computed results for nulls, duplicates and ties.

Route A runs 6 times on weekdays and is duplicated. Metro route B shares its name and runs 3 times on Mondays and
Thursdays. Route X is missing from gtfs_routes and runs twice daily. The window is the week starting Monday, 2025-06-02.
"""

import json
import math
from datetime import date, datetime

import pytest

from routebeat import Period
from routebeat.analytics import queries as analytics
from routebeat.demand import baselines
from routebeat.demand import queries as demand
from routebeat.models import queries as models
from routebeat.plans.queries import published_stop_map
from tests.support.tables import assert_rows, write_inputs

WEEK = Period("2025-06-02", "2025-06-08")
SERVICE_DATE_RANGE = ("20250101", "20251231")
RECEIVED_AT = datetime(2025, 7, 1)


def june_date(day):
    return date(2025, 6, day)


@pytest.fixture(scope="module")
def town(tmp_path_factory):
    municipalities = [
        {},
        {"D1C": "1", "D1N": "Zed", "V": "500"},
        {"D1C": "1", "D1N": "Abe", "V": "500"},
        {"D1C": "1", "V": "X"},
    ]
    rain_readings = [
        (2, 1.5),
        (2, 1.5),
        (3, 0.0),
        (4, 0.0),
        (5, None),
        (7, math.nan),
        (8, 2.0),
    ]
    return write_inputs(
        tmp_path_factory.mktemp("untidy"),
        feeds=[
            (1, "Town", "W", "1"),
            (2, "No timetable", None, "1"),
            (3, "Elsewhere", None, "9"),
            (4, "Nowhere"),
        ],
        gtfs_routes=[
            *[(1, "A", "9", None, "3")] * 2,
            (1, "B", "9", None, "1.0"),
            (1, "idle", "10", None, "700"),
            (1, None, "ghost", None, "bus"),
        ],
        gtfs_calendar=[
            (1, "work", *"1111100", *SERVICE_DATE_RANGE),
            (1, "some", *"1201000", *SERVICE_DATE_RANGE),
            (1, "all", *"1111111", *SERVICE_DATE_RANGE),
        ],
        gtfs_trips=[(1, "A", "work", "a"), (1, "B", "some", "b"), (1, "X", "all", "x")],
        gtfs_frequencies=[
            (1, trip, "06:00:00", "07:00:00", headway)
            for trip, headway in zip("abx", ("600", "1200", "1800"))
        ],
        gtfs_stops=[(1, "S"), (1, "S"), (1, None), (5, "S")],
        weather_hours=[
            (june_date(day), "1200 UTC", "W", "SP", mm, float(day), RECEIVED_AT)
            for day, mm in rain_readings
        ],
        population_payloads=[(1, "SP", RECEIVED_AT, json.dumps(municipalities))],
        demand_scenarios=[
            *[(1, 1, "9", 6, 2, 0.5, math.nan, RECEIVED_AT)] * 2,
            (2, 1, "10", 5, 3, math.inf, 30.0, RECEIVED_AT),
            (3, 1, None, 7, 4, 0.0, 10.0, RECEIVED_AT),
        ],
    )


def test_service_dates_require_day_flag_equal_to_one_and_date_in_range(spark, tmp_path):
    weekend_service = (1, "C", *"0000011", "20250607", "99991231")
    calendar = [
        *[weekend_service] * 2,
        (1, None, "1.0", "2", None, *"0000", *SERVICE_DATE_RANGE),
        (1, "reversed", *"1111111", "20250605", "20250604"),
        (1, "unreadable", *"1111111", "2025-06-01", "20251231"),
    ]
    data_dir = write_inputs(tmp_path, gtfs_calendar=calendar)
    weekend_rows = [
        (1, "C|2025-06-07", "C", june_date(7), 6),
        (1, "C|2025-06-08", "C", june_date(8), 7),
    ]
    assert_rows(
        models.service_dates(spark, data_dir, WEEK),
        [*weekend_rows * 2, (1, None, None, june_date(2), 1)],
    )
    assert_rows(
        models.dim_time(spark, data_dir, Period(june_date(6), june_date(7))),
        [
            (june_date(6), 2025, 6, 6, 5, "Friday", "June", False, 0),
            (june_date(7), 2025, 6, 7, 6, "Saturday", "June", True, 1),
        ],
    )


def test_dim_weather_counts_duplicates_and_keeps_missing_precipitation_null(
    spark, town
):
    actual = models.dim_weather(spark, town, WEEK).select(
        "data", "precipitacao_total_mm", "horas_observadas", "choveu"
    )
    expected = [
        (june_date(2), 3.0, 2, True),
        (june_date(3), 0.0, 1, False),
        (june_date(7), None, 1, None),
    ]
    assert_rows(actual.filter("day(data) IN (2, 3, 7)"), expected)


def test_network_kpis_count_duplicates_and_null_ids(spark, town):
    expected = [
        (1, 5, 3, 9.0, 2.0, 22.9, june_date(2), june_date(8)),
        (5, 0, 1, *[None] * 5),
    ]
    assert_rows(analytics.network_kpis(spark, town, WEEK), expected)


def test_shared_route_name_resolves_to_lowest_route_id(spark, town):
    assert_rows(
        analytics.route_directory(spark, town, WEEK),
        [(1, "10", 1, "idle", 1, 0.0), (1, "9", 2, "A", 2, 6.0)],
    )
    typical_supply_df = analytics.route_typical_supply(spark, town, WEEK).select(
        "route_id", "oferta_tipica"
    )
    assert_rows(typical_supply_df, [("A", 6.0), ("B", 3.0), ("idle", 0.0)])


def test_daily_series_finds_shared_name_and_unlisted_routes_by_id(spark, town):
    def get_daily_series(route_id, period=None):
        return analytics.route_daily_series(spark, town, WEEK, period, 1, route_id)

    assert_rows(
        get_daily_series("B"),
        [(1, "B", june_date(2), 1, 3, 20.0), (1, "B", june_date(5), 2, 3, 20.0)],
    )
    assert_rows(
        get_daily_series("X", Period(june_date(8), june_date(30))),
        [(1, "X", june_date(8), 1, 2, 30.0)],
    )
    assert_rows(get_daily_series("b"), [])


def test_longest_service_gap_breaks_ties_by_earliest_start(spark, town):
    expected = [
        (1, "A", 5, 1, 1, june_date(7)),
        (1, "B", 2, 2, 2, june_date(3)),
        (1, "idle", 0, 1, 6, june_date(2)),
    ]
    assert_rows(
        analytics.route_service_gaps(spark, town, Period(june_date(2), june_date(7))),
        expected,
    )


def test_unlisted_route_has_unknown_mode(spark, town):
    assert_rows(
        analytics.supply_by_mode(spark, town, WEEK),
        [
            (2025, 6, "Ônibus", 1, 1, 30, 10.0, 0.6),
            (2025, 6, "Metrô", 1, 1, 6, 20.0, 0.12),
            (2025, 6, "unknown", 1, 1, 14, 30.0, 0.28),
        ],
    )


def test_supply_per_capita_deduplicates_municipalities(spark, town):
    expected = [("1", "Abe", 500, 2, 50, 100 / 7), ("9", None, None, 1, 0, None)]
    assert_rows(analytics.supply_per_capita(spark, town, WEEK), expected)


def test_rain_effect_excludes_null_precipitation_days(spark, town):
    expected = [
        (1, "weekday", 1, 2, 11.0, 8.0, 3.0),
        (1, "sunday", 1, 0, 2.0, None, None),
    ]
    assert_rows(analytics.rain_effect_by_day_type(spark, town, WEEK), expected)


def test_odd_length_period_assigns_extra_day_to_second_half(spark, town):
    actual = analytics.network_period_trend(spark, town, WEEK, None)
    assert_rows(
        actual.select("n_dias", "oferta_media", "oferta_recente", "oferta_delta"),
        [(7, 7.14, 5.75, -3.25)],
    )


def test_scenarios_are_deduplicated_and_non_finite_weather_uses_defaults(spark, town):
    assert_rows(
        demand.scenario_features(spark, town, WEEK),
        [
            (1, 1, "A", 6.0, 6, 2, 1, 0.5, 20.0, 1),
            (2, 1, "idle", 0.0, 5, 3, 0, 0.0, 30.0, 0),
            (3, 1, None, 0.0, 7, 4, 1, 0.0, 10.0, 0),
        ],
    )


def test_demand_features_fill_missing_weather_with_defaults(spark, town):
    actual = demand.demand_features(spark, town, WEEK).filter(
        "route_id = 'X' AND day(data) IN (2, 5, 6)"
    )
    assert_rows(
        actual.select(
            "iso_dia_semana", "precipitacao_total_mm", "temperatura_media_c", "choveu"
        ),
        [(1, 3.0, 2.0, 1), (4, 0.0, 5.0, 0), (5, 0.0, 20.0, 0)],
    )


def test_unseen_route_falls_back_to_global_training_mean(spark):
    def make_demand_df(*rows):
        return spark.createDataFrame(
            rows, "feed_id bigint, route_id string, demanda_estimada_sim double"
        )

    train_df = make_demand_df((1, "A", 10.0), (1, "A", 20.0), (1, None, 60.0))
    predictions_df = baselines.predict_route_means(
        baselines.fit_route_means(train_df),
        make_demand_df((1, "A", 18.0), (1, None, 56.0), (2, "A", 30.0)),
    )
    assert_rows(
        predictions_df,
        [
            (1, "A", 18.0, 15.0, False),
            (1, None, 56.0, 60.0, False),
            (2, "A", 30.0, 30.0, True),
        ],
    )
    assert_rows(
        baselines.evaluate_by_feed(predictions_df),
        [
            (1, 2, 0, 3.5, math.sqrt(25 / 2)),
            (2, 1, 1, 0.0, 0.0),
            (None, 3, 1, 7 / 3, math.sqrt(25 / 3)),
        ],
    )


def test_heat_grid_floors_coordinates_and_deduplicates_stops(spark, tmp_path):
    stops = [
        ("S", "-11.405", "0.0099996"),
        ("S", "-11.405", "0.0099996"),
        ("T", "-11.41", "0.019"),
        ("U", "0", "0"),
    ]
    stops += [("far", "91", "0"), (None, "0", "0"), ("comma", "1,5", "0")]
    data_dir = write_inputs(
        tmp_path,
        gtfs_stops=[(1, stop, None, *coords) for stop, *coords in stops]
        + [(2, "S", None, "1", "1")],
        gtfs_stop_times=[
            (1, None, None, None, stop) for stop in ("S", "S", "T", "U", "far", "u")
        ],
    )
    expected = [
        (1, -1141, 1, 2, 3, 1.0),
        (1, 0, 0, 1, 1, 1 / 3),
        (2, 100, 100, 1, 0, 0.0),
    ]
    assert_rows(analytics.stop_heat_grid(spark, data_dir), expected)


def test_published_map_ranks_all_stops_and_centers_on_shown_stops(spark, tmp_path):
    stops = [
        (1, stop, None, lat, "1")
        for stop, lat in (("b", "2"), ("a", "4"), ("c", "8"), ("d", "50"), ("e", None))
    ]
    data_dir = write_inputs(
        tmp_path,
        gtfs_stops=[*stops, *[(2, "held back", None, "1", "1")] * 2],
        gtfs_stop_times=[
            (1, "unknown", None, None, stop, str(seq))
            for seq, stop in enumerate("abcceee")
        ],
    )
    assert_rows(
        published_stop_map(spark, data_dir, limit=2).select(
            "stop_id", "rank_no", "shown", "intensidade", "center_lat"
        ),
        [
            ("c", 1, True, 1.0, 6.0),
            ("a", 2, True, 0.5, 6.0),
            ("b", 3, False, 0.5, 6.0),
            ("d", 4, False, 0.0, 6.0),
        ],
    )


@pytest.fixture(scope="module")
def corridor(tmp_path_factory):
    """Write a GTFS feed in which two trips share the segment from Q to R.

    Trip t departs P at 7:40, 8:00 and 8:20 for Q and R. Trip u departs Q at 8:05 and 24:00 and takes longer to reach R.
    """
    stop_times = [
        *[("t", None, "10:00:00", "P", "1")] * 2,
        ("t", "10:04:00", "10:05:00", "Q", "2"),
        ("t", "10:07:00", None, "R", "10"),
        ("u", None, "0:00:00", "Q", "1"),
        ("u", "0:07:00", None, "R", "2"),
        ("u", None, None, "R", "3"),
        ("never", None, "0:00:00", "R", "1"),
        ("never", "0:01:00", "0:01:00", "P", "2"),
    ]
    windows = [
        ("t", "07:40:00", "08:40:00", "1200"),
        ("u", "08:05:00", "08:15:00", "600"),
    ]
    windows += [
        ("u", "24:00:00", "25:00:00", "3600"),
        ("u", "09:00:00", "10:00:00", "0"),
    ]
    return write_inputs(
        tmp_path_factory.mktemp("corridor"),
        gtfs_calendar=[(1, "all", *"1111111", *SERVICE_DATE_RANGE)],
        gtfs_trips=[
            (1, "A", "all", "t"),
            (1, "B", "all", "u"),
            (1, "C", "unknown", "u"),
            (1, "D", "all", "never"),
        ],
        gtfs_frequencies=[(1, *window) for window in windows],
        gtfs_stop_times=[(1, *stop_time) for stop_time in stop_times],
        gtfs_stops=[
            (1, "P", None, "0", "0"),
            *[(1, "Q", None, "0", "1")] * 2,
            (1, "R", None, "0.01", "1"),
        ],
    )


def test_stop_waits_combine_all_routes_and_extend_past_midnight(spark, corridor):
    assert_rows(
        analytics.stop_waits(spark, corridor, june_date(2)),
        [
            (1, "P", 3, 27_600, 30_000, 1200, 600.0),
            (
                1,
                "Q",
                4,
                27_900,
                86_400,
                56_100,
                (2 * 1200**2 + 56_100**2) / (2 * 58_500),
            ),
        ],
    )


def test_segment_travel_time_is_weighted_by_departures(spark, corridor):
    distance_m = math.radians(0.01) * 6_371_000
    assert_rows(
        analytics.segment_supply(spark, corridor, WEEK),
        [
            (1, "P", "Q", 1, 3.0, 240.0, None, None),
            (1, "Q", "R", 3, 5.0, 240.0, distance_m, 3.6 * distance_m / 240),
        ],
    )
