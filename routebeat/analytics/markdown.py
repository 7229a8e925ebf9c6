"""Render each feed's insights as a Markdown page. Pages are built in parallel using column expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from routebeat.analytics import network, routes, weather
from routebeat.analytics.report import MAX_LISTED_ROUTES
from routebeat.functions import literal, named
from routebeat.models import Warehouse
from routebeat.operators.unions import union_all

ROUTE_COLUMNS = {
    "Route": "coalesce(route_short_name, route_id)",
    "Departures per day": "media_viagens_dia",
    "Headway (min)": "headway_med_min",
}
WEEKDAY_COLUMNS = {"Day": "dia_semana", "Departures per day": "media_viagens_dia"}
RAIN_COLUMNS = {
    "Weather": "CASE WHEN choveu THEN 'rain' WHEN NOT choveu THEN 'dry' ELSE 'unknown' END",
    "Days": "n_dias",
    "Departures per day": "oferta_media",
    "Headway (min)": "headway_med_min",
}
CORRELATION_COLUMNS = {
    "With rain": "cast(corr_precip_oferta AS decimal(5, 4))",
    "With temperature": "cast(corr_temp_oferta AS decimal(5, 4))",
}


def _escape_cell(value: str) -> str:
    """Build SQL that formats a value as a single-line table cell with Markdown escaped. Nulls become 'n/a'."""
    single_line_sql = rf"regexp_replace(string({value}), r'\R', ' ')"
    return (
        rf"coalesce(regexp_replace({single_line_sql}, r'[\\|*_`<\[]', r'\\$0'), 'n/a')"
    )


def _ordered_concat_sql(text_sql: str, order_by: str, separator: str) -> str:
    return f"array_join(sort_array(collect_list(struct({order_by}, {text_sql} AS text))).text, {literal(separator)})"


def _render_section(
    title: str, df: DataFrame, order_by: str, columns: Mapping[str, str]
) -> DataFrame:
    """Render a heading and a Markdown table for each feed. Expects at most seven rows per feed in `df`."""
    header = f"## {title}\n\n| {' | '.join(columns)} |\n|{'---|' * len(columns)}\n"
    row_sql = f"concat('| ', concat_ws(' | ', {', '.join(map(_escape_cell, columns.values()))}), ' |')"
    return df.groupBy("feed_id").agg(
        *named(
            section=f"concat({literal(header)}, {_ordered_concat_sql(row_sql, order_by, '\n')})"
        )
    )


def render_pages(warehouse: Warehouse) -> DataFrame:
    """Render one `page` per active feed: supply by day of week, longest headways, top routes and weather effects."""
    daily_mart = warehouse.mart_supply_daily
    route_mart = warehouse.mart_supply_route
    dim_route = warehouse.dim_route
    sections = (
        _render_section(
            "Days of the week",
            network.aggregate_by_weekday(daily_mart),
            "iso_dia_semana",
            WEEKDAY_COLUMNS,
        ),
        _render_section(
            "Longest waits",
            routes.get_worst_headway_routes(route_mart, dim_route, MAX_LISTED_ROUTES),
            "rank_no",
            ROUTE_COLUMNS,
        ),
        _render_section(
            "Most departures",
            routes.get_top_supply_routes(route_mart, dim_route, MAX_LISTED_ROUTES),
            "rank_no",
            ROUTE_COLUMNS,
        ),
        _render_section(
            "Rainy and dry days",
            weather.aggregate_by_rain(daily_mart),
            "choveu",
            RAIN_COLUMNS,
        ),
        _render_section(
            "Correlation of departures",
            weather.compute_correlations(daily_mart),
            "n_dias",
            CORRELATION_COLUMNS,
        ),
    )
    title_sql = f"concat('# Planned supply of feed ', feed_id, ', {warehouse.window.start} to {warehouse.window.end}')"
    indexed_sections = union_all(
        section.selectExpr("*", f"{index} AS place")
        for index, section in enumerate(sections)
    )
    body_sql = _ordered_concat_sql("section", "place", "\n\n")
    return indexed_sections.groupBy("feed_id").agg(
        *named(page=rf"concat({title_sql}, '\n\n', {body_sql}, '\n')")
    )
