"""Analytical queries over the input tables in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from routebeat.analytics import (
    classes,
    connectivity,
    departures,
    hours,
    markdown,
    network,
    profiles,
    report,
    routes,
    stops,
    trends,
    weather,
)
from routebeat.models import Warehouse
from routebeat.models.supply import ROUTE_KEY
from routebeat.period import DEFAULT_WINDOW, Period
from routebeat.sinks.tables import write_table
from routebeat.workspace import materialize, new_folder

# Default reporting periods. Pass `None` as the period to use the whole window.
SEASON_PERIOD = Period(date(2025, 8, 15), date(2026, 3, 15))
SERIES_PERIOD = Period(date(2026, 1, 20), date(2026, 2, 20))
TREND_PERIOD = Period(date(2025, 10, 1), date(2026, 4, 30))
SERVICE_DATE = date(2026, 3, 2)


def top_supply_routes(
    spark: SparkSession, data_dir: str, window: Period = DEFAULT_WINDOW, limit: int = 10
) -> DataFrame:
    """Return each feed's routes with the most planned departures per day."""
    warehouse = Warehouse.from_folder(spark, data_dir, window)
    return routes.get_top_supply_routes(
        warehouse.mart_supply_route, warehouse.dim_route, limit
    )


def worst_headway_routes(
    spark: SparkSession, data_dir: str, window: Period = DEFAULT_WINDOW, limit: int = 10
) -> DataFrame:
    """Return each feed's routes with the longest mean headway."""
    warehouse = Warehouse.from_folder(spark, data_dir, window)
    return routes.get_worst_headway_routes(
        warehouse.mart_supply_route, warehouse.dim_route, limit
    )


def route_directory(
    spark: SparkSession, data_dir: str, window: Period = DEFAULT_WINDOW
) -> DataFrame:
    """List each feed's route names in order, each resolved to a route and its typical daily departures."""
    warehouse = Warehouse.from_folder(spark, data_dir, window)
    return routes.build_route_directory(
        warehouse.dim_route, warehouse.mart_supply_route
    )


def route_typical_supply(
    spark: SparkSession, data_dir: str, window: Period = DEFAULT_WINDOW
) -> DataFrame:
    """Return typical daily departures for every listed route, including those with missing or duplicate names."""
    warehouse = Warehouse.from_folder(spark, data_dir, window)
    return routes.with_typical_supply(
        routes.deduplicate_routes(warehouse.dim_route), warehouse.mart_supply_route
    )


def weekend_service_drop(
    spark: SparkSession, data_dir: str, window: Period = DEFAULT_WINDOW
) -> DataFrame:
    """Compute each route's drop in supply from working days to weekends, ranked within its feed."""
    weekend_drops = routes.compute_weekend_drop(
        Warehouse.from_folder(spark, data_dir, window).runs
    )
    return routes.rank_by_sunday_drop(materialize(weekend_drops))


def route_service_gaps(
    spark: SparkSession, data_dir: str, window: Period = DEFAULT_WINDOW
) -> DataFrame:
    """Find every listed route's service gaps (consecutive days without departures) and its longest gap."""
    warehouse = Warehouse.from_folder(spark, data_dir, window)
    return routes.find_service_gaps(warehouse.dim_route, warehouse.route_days, window)


def route_hourly_supply(
    spark: SparkSession, data_dir: str, window: Period = DEFAULT_WINDOW
) -> DataFrame:
    """Compute each route's departures by hour of day, for working days and weekends."""
    warehouse = Warehouse.from_folder(spark, data_dir, window)
    return hours.compute_hourly_supply(
        warehouse.stg_trips,
        warehouse.stg_frequencies,
        warehouse.service_day_counts,
        warehouse.runs,
    )


def route_service_span(
    spark: SparkSession, data_dir: str, window: Period = DEFAULT_WINDOW
) -> DataFrame:
    """Compute each route's service start and end times and its headway range, by day type."""
    warehouse = Warehouse.from_folder(spark, data_dir, window)
    return hours.compute_service_span(
        warehouse.stg_trips, warehouse.stg_frequencies, warehouse.service_day_counts
    )


def route_service_classes(
    spark: SparkSession,
    data_dir: str,
    window: Period = DEFAULT_WINDOW,
    n_classes: int = 5,
) -> DataFrame:
    """Cluster the routes of all feeds into service classes, such as frequent trunk lines or infrequent night lines."""
    return classes.cluster_routes_by_service(
        Warehouse.from_folder(spark, data_dir, window).mart_supply_route, n_classes
    )


def supply_by_mode(
    spark: SparkSession, data_dir: str, window: Period = DEFAULT_WINDOW
) -> DataFrame:
    """Compute monthly departures across all feeds by transport mode, with each mode's share."""
    warehouse = Warehouse.from_folder(spark, data_dir, window)
    return routes.compute_monthly_supply_by_mode(
        warehouse.route_days, warehouse.dim_route
    )


def network_kpis(
    spark: SparkSession, data_dir: str, window: Period = DEFAULT_WINDOW
) -> DataFrame:
    """Compute each feed's KPIs: route and stop counts, supply, headway and date range."""
    warehouse = Warehouse.from_folder(spark, data_dir, window)
    return network.compute_kpis(
        warehouse.network_days, warehouse.dim_route, warehouse.dim_stop
    )


def supply_per_capita(
    spark: SparkSession, data_dir: str, window: Period = DEFAULT_WINDOW
) -> DataFrame:
    """Compute daily departures per 1,000 inhabitants for every town served by a feed."""
    warehouse = Warehouse.from_folder(spark, data_dir, window)
    return network.compute_per_capita_supply(
        warehouse.mart_supply_route, warehouse.feeds, warehouse.dim_population, window
    )


def seasonality_weekday(
    spark: SparkSession,
    data_dir: str,
    window: Period = DEFAULT_WINDOW,
    period: Period | None = None,
) -> DataFrame:
    """Compute each feed's mean daily departures by day of week."""
    warehouse = Warehouse.from_folder(spark, data_dir, window.narrowed_to(period))
    return network.aggregate_by_weekday(
        trends.filter_by_period(warehouse.network_days, period)
    )


def seasonality_month(
    spark: SparkSession,
    data_dir: str,
    window: Period = DEFAULT_WINDOW,
    period: Period | None = SEASON_PERIOD,
) -> DataFrame:
    """Compute each feed's mean daily departures by month within a period."""
    warehouse = Warehouse.from_folder(spark, data_dir, window.narrowed_to(period))
    return network.aggregate_by_month(
        trends.filter_by_period(warehouse.network_days, period)
    )


def daily_series(
    spark: SparkSession,
    data_dir: str,
    window: Period = DEFAULT_WINDOW,
    period: Period | None = SERIES_PERIOD,
) -> DataFrame:
    """Build the daily supply time series for a period, per network and per route name."""
    warehouse = Warehouse.from_folder(spark, data_dir, window.narrowed_to(period))
    return trends.filter_by_period(
        trends.build_daily_series(
            warehouse.mart_supply_daily, warehouse.runs, warehouse.dim_route
        ),
        period,
    )


def route_daily_series(
    spark: SparkSession,
    data_dir: str,
    window: Period = DEFAULT_WINDOW,
    period: Period | None = TREND_PERIOD,
    feed_id: int | None = None,
    route_id: str | None = None,
) -> DataFrame:
    """Build a period's daily supply time series for every route, or for one selected by id regardless of name."""
    route_days = Warehouse.from_folder(
        spark, data_dir, window.narrowed_to(period)
    ).route_days
    return trends.build_route_series(
        trends.filter_by_period(route_days, period), feed_id, route_id
    )


def network_period_trend(
    spark: SparkSession,
    data_dir: str,
    window: Period = DEFAULT_WINDOW,
    period: Period | None = TREND_PERIOD,
) -> DataFrame:
    """Compute each feed's mean supply and headway in a period, and the change from the first half to the second."""
    warehouse = Warehouse.from_folder(spark, data_dir, window.narrowed_to(period))
    return trends.compute_half_period_change(
        trends.filter_by_period(warehouse.network_days, period),
        ["feed_id"],
        "total_viagens",
    )


def route_period_trend(
    spark: SparkSession,
    data_dir: str,
    window: Period = DEFAULT_WINDOW,
    period: Period | None = TREND_PERIOD,
) -> DataFrame:
    """Compute each route's mean supply and headway in a period, and the change from the first half to the second."""
    route_days = Warehouse.from_folder(
        spark, data_dir, window.narrowed_to(period)
    ).route_days.filter("route_id IS NOT NULL")
    return trends.compute_half_period_change(
        trends.filter_by_period(route_days, period), ROUTE_KEY, "n_viagens"
    )


def rain_aggregate(
    spark: SparkSession, data_dir: str, window: Period = DEFAULT_WINDOW
) -> DataFrame:
    """Aggregate each feed's supply and headway for rainy and dry days."""
    return weather.aggregate_by_rain(
        Warehouse.from_folder(spark, data_dir, window).mart_supply_daily
    )


def weather_supply_corr(
    spark: SparkSession, data_dir: str, window: Period = DEFAULT_WINDOW
) -> DataFrame:
    """Compute the correlation of each feed's daily departures with precipitation and with temperature."""
    return weather.compute_correlations(
        Warehouse.from_folder(spark, data_dir, window).mart_supply_daily
    )


def rain_effect_by_day_type(
    spark: SparkSession, data_dir: str, window: Period = DEFAULT_WINDOW
) -> DataFrame:
    """Compare each feed's supply on rainy and dry days, separately for working days, Saturdays and Sundays."""
    return weather.compute_rain_effect(
        Warehouse.from_folder(spark, data_dir, window).mart_supply_daily
    )


def stop_activity(
    spark: SparkSession, data_dir: str, limit: int = stops.MAX_MAP_STOPS
) -> DataFrame:
    """Return each feed's busiest stops for the map layer, with coordinates, visit counts and intensity."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return stops.get_busiest_stops(warehouse.dim_stop, warehouse.stop_passages, limit)


def map_center(
    spark: SparkSession, data_dir: str, limit: int = stops.MAX_MAP_STOPS
) -> DataFrame:
    """Compute each feed's map centre as the median position of its busiest stops."""
    return stops.compute_map_centres(stop_activity(spark, data_dir, limit))


def stop_heat_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each network's heat map by summing all stop visits on a 0.01-degree grid."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return stops.build_heat_grid(warehouse.dim_stop, warehouse.stop_passages)


def stop_service_level(
    spark: SparkSession, data_dir: str, window: Period = DEFAULT_WINDOW
) -> DataFrame:
    """Compute each stop's mean planned departures per day and the number of routes serving it."""
    warehouse = Warehouse.from_folder(spark, data_dir, window)
    return stops.compute_service_level(
        warehouse.stg_stop_times,
        warehouse.patterns,
        warehouse.service_day_counts,
        window,
    )


def stop_waits(
    spark: SparkSession, data_dir: str, service_date: date = SERVICE_DATE
) -> DataFrame:
    """Summarize each stop's departure times across all routes on one day, with the longest gap and mean wait."""
    warehouse = Warehouse.from_folder(
        spark, data_dir, Period(service_date, service_date)
    )
    return departures.stop_waits(
        warehouse.stg_trips,
        warehouse.service_day_counts,
        warehouse.stg_frequencies,
        warehouse.stg_stop_times,
    )


def segment_supply(
    spark: SparkSession, data_dir: str, window: Period = DEFAULT_WINDOW
) -> DataFrame:
    """Compute departures, route count, running time and speed for each segment between consecutive stops."""
    warehouse = Warehouse.from_folder(spark, data_dir, window)
    return departures.segment_supply(
        warehouse.stg_stop_times,
        warehouse.patterns,
        warehouse.service_day_counts,
        warehouse.dim_stop,
        window,
    )


def stop_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each network, where stops are linked by trips."""
    return connectivity.find_stop_components(
        Warehouse.from_folder(spark, data_dir).stg_stop_times
    )


def transfers_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the boardings needed to reach each stop from the network's busiest stop."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return connectivity.count_boardings_from_hub(
        warehouse.stg_stop_times, warehouse.stg_trips
    )


def stop_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stop's trip-weighted PageRank within its network to identify structural bottlenecks."""
    return connectivity.importance(
        Warehouse.from_folder(spark, data_dir).stg_stop_times
    )


def approx_network_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct stops, trips and stop-trip pairs, per feed and overall."""
    return profiles.estimate_network_size(
        Warehouse.from_folder(spark, data_dir).stg_stop_times
    )


def approx_headway_quantiles(
    spark: SparkSession, data_dir: str, window: Period = DEFAULT_WINDOW
) -> DataFrame:
    """Estimate the p50, p90 and p99 planned headway, per feed and overall."""
    return profiles.estimate_headway_quantiles(
        Warehouse.from_folder(spark, data_dir, window).route_days
    )


def approx_busiest_stops(
    spark: SparkSession, data_dir: str, min_share: float = 0.0004
) -> DataFrame:
    """Find the stops that account for at least `min_share` of stop visits across all feeds."""
    return profiles.find_dominant_stops(
        Warehouse.from_folder(spark, data_dir).stg_stop_times, min_share
    )


def insights_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: Period = DEFAULT_WINDOW,
) -> DataFrame:
    """Write each feed's report metrics: size, weekend drop, best and worst routes, and weather correlations."""
    warehouse = Warehouse.from_folder(spark, data_dir, window).keep(
        "runs", "mart_supply_daily"
    )
    return write_table(
        report.build_insights(warehouse),
        output_dir or new_folder(spark, "report"),
        "insights_report",
    )


def insights_markdown(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: Period = DEFAULT_WINDOW,
) -> DataFrame:
    """Write each feed's report as a human-readable Markdown page."""
    warehouse = Warehouse.from_folder(spark, data_dir, window).keep(
        "runs", "mart_supply_daily"
    )
    return write_table(
        markdown.render_pages(warehouse),
        output_dir or new_folder(spark, "report"),
        "insights_markdown",
    )
