"""Tests on a two-route network with hand-computed expected results.

Route A runs 9 times on weekdays (one hour at a 10-minute headway, one at 20 minutes) and 3 times on Saturdays.
Night route N runs twice a day, across midnight. The window is the week starting Monday, 2025-06-02.
"""

from datetime import date, datetime

import pytest

from routebeat import Period
from routebeat.analytics import markdown, trends
from routebeat.analytics import queries as analytics
from routebeat.models import Warehouse
from routebeat.models import queries as models
from tests.support.tables import assert_rows, write_inputs

WEEK = Period("2025-06-02", "2025-06-08")


@pytest.fixture(scope="module")
def town(tmp_path_factory):
    year = ("20250101", "20251231")
    rain_by_day = {2: 0.0, 3: 0.0, 4: None, 7: 5.0, 8: 9.0}
    return write_inputs(
        tmp_path_factory.mktemp("town"),
        feeds=[(1, "Town", "W", None)],
        gtfs_routes=[(1, "A", "Avenue", None, "3"), (1, "N", "Night", None, "3")],
        gtfs_calendar=[
            (1, "work", *"1111100", *year),
            (1, "sat", *"0000010", *year),
            (1, "all", *"1111111", *year),
        ],
        gtfs_trips=[
            (1, "A", "work", "a1"),
            (1, "A", "sat", "a2"),
            (1, "A", "work", "untimed"),
            (1, "N", "all", "n1"),
        ],
        gtfs_frequencies=[
            (1, "a1", "06:00:00", "07:00:00", "600"),
            (1, "a1", "07:00:00", "08:00:00", "1200"),
            (1, "a1", "08:00:00", "09:00:00", "0"),
            (1, "a2", "06:00:00", "07:00:00", "1200"),
            (1, "n1", "23:30:00", "25:30:00", "3600"),
        ],
        gtfs_stops=[
            (1, "S1", "Square", "-23", "-46"),
            (1, "S2", "Park", "-24", "-47"),
            (1, "S3", "Unplaced"),
        ],
        gtfs_stop_times=[
            (1, "a1", None, None, "S1", "1"),
            (1, "a1", None, None, "S2", "2"),
            (1, "n1", None, None, "S1", "1"),
        ],
        weather_hours=[
            (date(2025, 6, day), "1200 UTC", "W", "SP", mm, 20.0, datetime(2025, 7, 1))
            for day, mm in rain_by_day.items()
        ],
    )


def test_computes_departures_and_headway_per_pattern(spark, town):
    actual = models.pattern_supply(spark, town).select(
        "trip_id", "n_paradas", "partidas_dia", "headway_med_secs"
    )
    assert_rows(
        actual,
        [
            ("a1", 2, 9.0, 900.0),
            ("a2", 0, 3.0, 1200.0),
            ("untimed", 0, 0.0, None),
            ("n1", 1, 2.0, 3600.0),
        ],
    )


def test_ranks_routes_by_highest_supply_and_longest_headway(spark, town):
    assert_rows(
        analytics.top_supply_routes(spark, town, WEEK, limit=1),
        [(1, 1, "A", "Avenue", 8.0, 15.8)],
    )
    assert_rows(
        analytics.worst_headway_routes(spark, town, WEEK, limit=1),
        [(1, 1, "N", "Night", 60.0, 2.0)],
    )


def test_supply_by_weekday(spark, town):
    actual = analytics.seasonality_weekday(
        spark, town, WEEK, period=Period("2025-06-06", "2025-06-30")
    )
    assert_rows(
        actual.select("dia", "media_viagens_dia"),
        [("Sex", 11.0), ("Sáb", 5.0), ("Dom", 2.0)],
    )


def test_empty_period_preserves_columns(spark, town):
    actual = analytics.seasonality_month(
        spark, town, WEEK, period=Period("2025-07-01", "2025-07-31")
    )
    assert actual.isEmpty() and actual.columns == [
        "feed_id",
        "ano",
        "mes",
        "n_dias",
        "media_viagens_dia",
    ]


def test_null_precipitation_days_are_grouped_separately(spark, town):
    actual = analytics.rain_aggregate(spark, town, WEEK).select(
        "choveu", "condicao", "n_dias", "oferta_media"
    )
    assert_rows(
        actual,
        [
            (True, "com chuva", 2, 4.0),
            (False, "sem chuva", 2, 11.0),
            (None, "sem chuva", 3, 11.0),
        ],
    )


def test_correlation_is_null_for_constant_column(spark, town):
    assert_rows(
        analytics.weather_supply_corr(spark, town, WEEK), [(1, 4, -0.9941, None)]
    )


def test_hours_past_midnight_wrap_around(spark, town):
    night_route_df = analytics.route_hourly_supply(spark, town, WEEK).filter(
        "route_id = 'N' AND fim_de_semana"
    )
    assert_rows(
        night_route_df.select("hora", "partidas_media"), [(23, 0.5), (0, 1.0), (1, 0.5)]
    )


def test_map_excludes_stops_without_coordinates(spark, town):
    actual = analytics.stop_activity(spark, town).select(
        "stop_id", "n_passagens", "intensidade"
    )
    assert_rows(actual, [("S1", 2, 1.0), ("S2", 1, 0.5)])
    assert_rows(analytics.map_center(spark, town), [(1, 2, -23.5, -46.5)])


def test_computes_change_between_period_halves(spark):
    series = {
        "rising": [10, 10, 20, 20],
        "falling": [20, 20, 10, 10],
        "odd": [1, 2, 4],
        "single": [5],
    }
    rows = [
        (name, date(2025, 6, day), value, 1.0)
        for name in series
        for day, value in enumerate(series[name], start=1)
    ]
    daily_df = spark.createDataFrame(
        rows, "name string, data date, supply int, headway_med_min double"
    )
    actual = trends.compute_half_period_change(daily_df, ["name"], "supply").select(
        "name", "oferta_recente", "oferta_delta"
    )
    assert_rows(
        actual,
        [
            ("rising", 20.0, 10.0),
            ("falling", 10.0, -10.0),
            ("odd", 3.0, 2.0),
            ("single", 5.0, 0.0),
        ],
    )


def test_service_span_extends_past_midnight(spark, town):
    actual = (
        analytics.route_service_span(spark, town, WEEK)
        .filter("NOT fim_de_semana")
        .drop("feed_id", "fim_de_semana")
    )
    assert_rows(
        actual,
        [("A", 21600, 28800, 10.0, 20.0, 2.0), ("N", 84600, 91800, 60.0, 60.0, 2.0)],
    )


def test_renders_report_as_markdown(spark, town):
    (report,) = analytics.insights_markdown(spark, town, window=WEEK).collect()
    assert report.page.startswith(
        "# Planned supply of feed 1, 2025-06-02 to 2025-06-08\n\n## Days of the week\n"
    )
    assert "| Saturday | 5.0 |\n| Sunday | 2.0 |\n\n## Longest waits\n" in report.page
    assert (
        "|---|---|---|\n| Night | 2.0 | 60.0 |\n| Avenue | 8.0 | 15.8 |\n\n## Most departures\n"
        in report.page
    )
    assert report.page.endswith(
        "| With rain | With temperature |\n|---|---|\n| -0.9941 | n/a |\n"
    )


def test_route_names_are_escaped_in_markdown(spark, town):
    warehouse = Warehouse.from_folder(spark, town, WEEK)
    warehouse.dim_route = warehouse.dim_route.replace(
        "Night", "a|b\r\n<c>", "route_short_name"
    )
    assert (
        r"| a\|b \<c> | 2.0 | 60.0 |" in markdown.render_pages(warehouse).first().page
    )
