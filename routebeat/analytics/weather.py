"""Analysis of the relationship between weather and supply. All metrics are computed from the daily mart."""

from __future__ import annotations

from pyspark.sql import DataFrame

from routebeat.functions import named, rounded

# Floating-point tolerance: smaller differences can come from summation order and don't count as variation.
EPSILON = 1e-9


def aggregate_by_rain(daily_mart: DataFrame) -> DataFrame:
    """Aggregate each feed's supply separately for rainy days, dry days and days with no precipitation data."""
    return daily_mart.groupBy("feed_id", "choveu").agg(
        *named(
            condicao="if(choveu, 'com chuva', 'sem chuva')",
            n_dias="count(*)",
            oferta_media=rounded("avg(total_viagens)"),
            headway_med_min=rounded("avg(headway_med_min)", 2),
        )
    )


def _correlation_with_supply(column: str) -> str:
    """Build SQL for Pearson's r over days with precipitation data. A constant series gives null, where `corr` fails."""
    is_valid = f"precipitacao_total_mm IS NOT NULL AND {column} IS NOT NULL"
    x = f"if({is_valid}, {column}, NULL)"
    y = f"if({is_valid}, total_viagens, NULL)"
    has_variance = f"max({x}) - min({x}) > {EPSILON} AND max({y}) > min({y})"
    return rounded(
        f"if({has_variance}, try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y})), NULL)",
        4,
    )


def compute_correlations(daily_mart: DataFrame) -> DataFrame:
    """Compute the correlation of each feed's daily departures with precipitation and with temperature."""
    return daily_mart.groupBy("feed_id").agg(
        *named(
            n_dias="count(precipitacao_total_mm)",
            corr_precip_oferta=_correlation_with_supply("precipitacao_total_mm"),
            corr_temp_oferta=_correlation_with_supply("temperatura_media_c"),
        )
    )


def compute_rain_effect(daily_mart: DataFrame) -> DataFrame:
    """Compare supply on rainy and dry days, stratified by day type so that rainy weekends don't confound the result."""
    day_type = "CASE iso_dia_semana WHEN 6 THEN 'saturday' WHEN 7 THEN 'sunday' ELSE 'weekday' END"
    return (
        daily_mart.filter("choveu IS NOT NULL")
        .groupBy("feed_id", *named(day_type=day_type))
        .agg(
            *named(
                dias_com_chuva="count_if(choveu)",
                dias_sem_chuva="count_if(NOT choveu)",
                oferta_com_chuva="avg(if(choveu, total_viagens, NULL))",
                oferta_sem_chuva="avg(if(choveu, NULL, total_viagens))",
            )
        )
        .selectExpr(
            "*", f"{rounded('oferta_com_chuva - oferta_sem_chuva', 2)} AS diferenca"
        )
    )
