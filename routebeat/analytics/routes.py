"""Route analytics: rankings, name resolution and supply variation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from routebeat.functions import named, rounded
from routebeat.models.marts import daily_mean
from routebeat.models.supply import ROUTE_KEY
from routebeat.operators.joins import lookup_join
from routebeat.operators.ordering import find_date_gaps, over, top_per_group, with_rank
from routebeat.period import Period

ROUTE_NAME_KEY = ("feed_id", "route_short_name")


def deduplicate_routes(dim_route: DataFrame) -> DataFrame:
    """Return one row per feed and non-null route id, taking the minimum name and mode among duplicates."""
    by_route = dim_route.filter("route_id IS NOT NULL").groupBy(*ROUTE_KEY)
    return by_route.agg(
        *named(route_short_name="min(route_short_name)", modo="min(modo)")
    )


def _get_top_routes(
    mart: DataFrame, dim_route: DataFrame, sort_col: str, extra_col: str, limit: int
) -> DataFrame:
    candidates = mart.filter(f"{sort_col} IS NOT NULL").join(
        deduplicate_routes(dim_route), list(ROUTE_KEY)
    )
    top_routes = top_per_group(
        candidates, ["feed_id"], [f"{sort_col} DESC", "route_id"], limit
    )
    return top_routes.select(
        "feed_id", "rank_no", "route_id", "route_short_name", sort_col, extra_col
    )


def get_top_supply_routes(
    route_mart: DataFrame, dim_route: DataFrame, limit: int
) -> DataFrame:
    """Return each feed's routes in `dim_route` with the most departures per day."""
    return _get_top_routes(
        route_mart, dim_route, "media_viagens_dia", "headway_med_min", limit
    )


def get_worst_headway_routes(
    route_mart: DataFrame, dim_route: DataFrame, limit: int
) -> DataFrame:
    """Return each feed's routes in `dim_route` with the longest mean headway."""
    return _get_top_routes(
        route_mart, dim_route, "headway_med_min", "media_viagens_dia", limit
    )


def resolve_route_names(dim_route: DataFrame) -> DataFrame:
    """Map each feed's route short names to the lowest route id among the `n_routes` routes sharing the name."""
    named_routes = dim_route.select(*ROUTE_NAME_KEY, "route_id").dropna().distinct()
    return named_routes.groupBy(*ROUTE_NAME_KEY).agg(
        *named(route_id="min(route_id)", n_routes="count(*)")
    )


def compute_typical_supply(route_mart: DataFrame) -> DataFrame:
    """Compute each route's unrounded mean departures per operating day as `oferta_tipica`."""
    return route_mart.selectExpr(
        *ROUTE_KEY, "total_viagens_periodo / dias_operados AS oferta_tipica"
    )


def with_typical_supply(routes: DataFrame, route_mart: DataFrame) -> DataFrame:
    """Add `oferta_tipica`, which is 0 for a route that never runs."""
    joined = lookup_join(routes, compute_typical_supply(route_mart), ROUTE_KEY, "left")
    return joined.selectExpr(
        *routes.columns, "coalesce(oferta_tipica, 0D) AS oferta_tipica"
    )


def build_route_directory(dim_route: DataFrame, route_mart: DataFrame) -> DataFrame:
    """List each feed's route names for a route picker, numbered in name order, with route id and typical supply."""
    ranked = with_rank(
        resolve_route_names(dim_route), ["feed_id"], ["route_short_name"], "list_no"
    )
    return with_typical_supply(
        ranked.select(*ROUTE_NAME_KEY, "list_no", "route_id", "n_routes"), route_mart
    )


def compute_weekend_drop(runs: DataFrame) -> DataFrame:
    """Compute each route's percentage drop in supply on Saturdays and Sundays relative to weekdays."""

    def mean_supply_sql(weekday_filter: str) -> str:
        return f"coalesce({daily_mean('n_viagens', f'weekday(first_date) {weekday_filter}')}, 0D)"

    return (
        runs.filter("route_id IS NOT NULL")
        .groupBy(*ROUTE_KEY)
        .agg(
            *named(
                oferta_util=mean_supply_sql("< 5"),
                oferta_sabado=mean_supply_sql("= 5"),
                oferta_domingo=mean_supply_sql("= 6"),
            )
        )
        .filter("oferta_util > 0")
        .select(
            "*",
            *named(
                queda_sabado_pct=rounded(
                    "100 * (1 - try_divide(oferta_sabado, oferta_util))", 1
                ),
                queda_domingo_pct=rounded(
                    "100 * (1 - try_divide(oferta_domingo, oferta_util))", 1
                ),
            ),
        )
    )


def rank_by_sunday_drop(drops: DataFrame) -> DataFrame:
    """Add `rank_no` within each feed, largest Sunday drop first. Ties share a rank."""
    with_sort_key = drops.selectExpr("*", "0 - queda_domingo_pct AS sunday_change")
    return with_rank(with_sort_key, ["feed_id"], ["sunday_change"], "rank_no").select(
        *drops.columns, "rank_no"
    )


def find_service_gaps(
    dim_route: DataFrame, route_days: DataFrame, window: Period
) -> DataFrame:
    """Return the number of service days, number of service gaps and longest gap for each route in `dim_route`."""
    routes = deduplicate_routes(dim_route).select(*ROUTE_KEY)
    gaps = find_date_gaps(routes, route_days.filter("n_viagens > 0"), window)
    gap_stats = gaps.groupBy(*ROUTE_KEY).agg(
        *named(
            unserved="sum(n_days)",
            gaps="count(*)",
            longest="max(n_days)",
            longest_gap_start="min_by(gap_start, struct(-n_days, gap_start))",
        )
    )
    return routes.join(gap_stats, list(ROUTE_KEY), "left").selectExpr(
        *ROUTE_KEY,
        f"int({window.n_days} - coalesce(unserved, 0)) AS served_days",
        "int(coalesce(gaps, 0)) AS n_gaps",
        "coalesce(longest, 0) AS longest_gap_days",
        "longest_gap_start",
    )


def compute_monthly_supply_by_mode(
    route_days: DataFrame, dim_route: DataFrame
) -> DataFrame:
    """Aggregate departures across all feeds by month and transport mode, with each mode's share of the month.

    Aggregating by route, then by feed, then overall replaces both distinct counts with plain counts.
    """
    sum_exprs = {
        name: f"sum({name})" for name in ("total_viagens", "headway_sum", "n_headways")
    }
    route_months = route_days.groupBy(
        *ROUTE_KEY, *named(ano="year(data)", mes="month(data)")
    ).agg(
        *named(
            total_viagens="sum(n_viagens)",
            headway_sum="sum(headway_med_min)",
            n_headways="count(headway_med_min)",
        )
    )
    return (
        route_months.join(deduplicate_routes(dim_route), list(ROUTE_KEY), "left")
        .groupBy("ano", "mes", *named(modo="coalesce(modo, 'unknown')"), "feed_id")
        .agg(*named(n_linhas="count(*)", **sum_exprs))
        .groupBy("ano", "mes", "modo")
        .agg(*named(n_feeds="count(*)", n_linhas="sum(n_linhas)", **sum_exprs))
        .selectExpr(
            "* EXCEPT (headway_sum, n_headways)",
            "try_divide(headway_sum, n_headways) AS headway_med_min",
            f"try_divide(total_viagens, sum(total_viagens) {over(['ano', 'mes'])}) AS share",
        )
    )
