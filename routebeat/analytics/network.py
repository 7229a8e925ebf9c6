"""Network-level metrics: size, KPIs, seasonality and supply per capita."""

from __future__ import annotations

from pyspark.sql import DataFrame

from routebeat.functions import label, named, rounded
from routebeat.operators.unions import union_all
from routebeat.period import Period

# Dashboard labels, keyed by ISO weekday.
WEEKDAY_LABELS = {1: "Seg", 2: "Ter", 3: "Qua", 4: "Qui", 5: "Sex", 6: "Sáb", 7: "Dom"}


def count_routes_and_stops(dim_route: DataFrame, dim_stop: DataFrame) -> DataFrame:
    """Count the route rows and stop rows in each feed."""
    routes_and_stops = union_all(
        [
            dim_route.selectExpr("feed_id", "1 AS route"),
            dim_stop.selectExpr("feed_id", "1 AS stop"),
        ]
    )
    return routes_and_stops.groupBy("feed_id").agg(
        *named(n_linhas="count(route)", n_paradas="count(stop)")
    )


def compute_kpis(
    daily_supply: DataFrame, dim_route: DataFrame, dim_stop: DataFrame
) -> DataFrame:
    """Compute each feed's route and stop counts, working-day and weekend supply, mean headway and date range."""
    supply = daily_supply.groupBy("feed_id").agg(
        *named(
            oferta_util=rounded("avg(if(fim_de_semana, NULL, total_viagens))"),
            oferta_fim_semana=rounded("avg(if(fim_de_semana, total_viagens, NULL))"),
            headway_med_min=rounded("avg(headway_med_min)", 1),
            data_inicio="min(data)",
            data_fim="max(data)",
        )
    )
    return (
        count_routes_and_stops(dim_route, dim_stop)
        .join(supply, "feed_id", "full")
        .fillna(0, ["n_linhas", "n_paradas"])
    )


def aggregate_by_weekday(daily_supply: DataFrame) -> DataFrame:
    """Compute each feed's mean departures by day of week, with display labels."""
    weekday_means = daily_supply.groupBy("feed_id", "iso_dia_semana", "dia_semana").agg(
        *named(mean="avg(total_viagens)")
    )
    return weekday_means.selectExpr(
        "* EXCEPT (mean)",
        f"{label('iso_dia_semana', WEEKDAY_LABELS)} AS dia",
        "if(iso_dia_semana <= 5, 'Dia útil', 'Fim de semana') AS tipo_dia",
        f"{rounded('mean', 1)} AS media_viagens_dia",
    )


def aggregate_by_month(daily_supply: DataFrame) -> DataFrame:
    """Compute each feed's number of service days and mean daily departures by month."""
    return daily_supply.groupBy("feed_id", "ano", "mes").agg(
        *named(n_dias="count(*)", media_viagens_dia=rounded("avg(total_viagens)", 1))
    )


def compute_per_capita_supply(
    route_mart: DataFrame, feeds: DataFrame, population: DataFrame, window: Period
) -> DataFrame:
    """Compute daily departures per 1,000 inhabitants for each served town, using its largest reported population."""
    feed_totals = route_mart.groupBy("feed_id").agg(
        *named(departures="sum(total_viagens_periodo)")
    )
    town_supply = (
        feeds.filter("regiao_codigo IS NOT NULL")
        .join(feed_totals, "feed_id", "left")
        .groupBy("regiao_codigo")
        .agg(*named(n_feeds="count(*)", total_viagens="coalesce(sum(departures), 0)"))
    )
    dedup_order = (
        "struct(populacao IS NULL, ~populacao, regiao_nome IS NULL, regiao_nome)"
    )
    towns = population.groupBy("regiao_codigo").agg(
        *named(town=f"min_by(struct(regiao_nome, populacao), {dedup_order})")
    )
    rate_sql = f"if(town.populacao > 0, total_viagens / {window.n_days} * 1000 / town.populacao, NULL)"
    return town_supply.join(towns, "regiao_codigo", "left").selectExpr(
        "regiao_codigo",
        "town.*",
        "n_feeds",
        "total_viagens",
        f"{rate_sql} AS viagens_dia_por_mil",
    )
