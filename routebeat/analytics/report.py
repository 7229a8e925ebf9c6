"""Metrics for each feed's insights report."""

from __future__ import annotations

from pyspark.sql import DataFrame

from routebeat.analytics import network, routes, weather
from routebeat.functions import literal, named, rounded
from routebeat.models import Warehouse

MAX_LISTED_ROUTES = 5


def _concat_ranked_routes(ranked_routes: DataFrame, output_col: str) -> DataFrame:
    sorted_ids_sql = "sort_array(collect_list(struct(rank_no, route_id))).route_id"
    return ranked_routes.groupBy("feed_id").agg(
        *named(**{output_col: f"array_join({sorted_ids_sql}, '|')"})
    )


def build_insights(warehouse: Warehouse) -> DataFrame:
    """Build one row per active feed: size, weekend drop, best and worst routes, and weather correlations."""
    daily_mart = warehouse.mart_supply_daily
    route_mart = warehouse.mart_supply_route
    dim_route = warehouse.dim_route
    report = (
        network.aggregate_by_weekday(daily_mart)
        .groupBy("feed_id")
        .agg(
            *named(
                oferta_util="min_by(media_viagens_dia, if(iso_dia_semana <= 5, iso_dia_semana, NULL))",
                oferta_sabado="max(if(iso_dia_semana = 6, media_viagens_dia, NULL))",
                oferta_domingo="max(if(iso_dia_semana = 7, media_viagens_dia, NULL))",
            )
        )
    )
    sections = (
        network.count_routes_and_stops(dim_route, warehouse.dim_stop),
        _concat_ranked_routes(
            routes.get_top_supply_routes(route_mart, dim_route, MAX_LISTED_ROUTES),
            "maior_oferta",
        ),
        _concat_ranked_routes(
            routes.get_worst_headway_routes(route_mart, dim_route, MAX_LISTED_ROUTES),
            "gargalos",
        ),
        weather.aggregate_by_rain(daily_mart)
        .filter("choveu")
        .select("feed_id", "n_dias", "oferta_media"),
        weather.compute_correlations(daily_mart).drop("n_dias"),
    )
    for section in sections:
        report = report.join(section, "feed_id", "left")
    return report.selectExpr(
        "feed_id",
        "coalesce(n_linhas, 0) AS n_linhas",
        "coalesce(n_paradas, 0) AS n_paradas",
        f"{literal(warehouse.window.start)} AS periodo_inicio",
        f"{literal(warehouse.window.end)} AS periodo_fim",
        "oferta_util",
        "oferta_sabado",
        "oferta_domingo",
        f"{rounded('100 * (1 - try_divide(oferta_domingo, oferta_util))')} AS queda_domingo_pct",
        "maior_oferta",
        "gargalos",
        "coalesce(n_dias, 0) AS dias_com_chuva",
        "oferta_media AS oferta_com_chuva",
        "corr_precip_oferta",
        "corr_temp_oferta",
    )
