"""Daily time series and their trends within a period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from routebeat.analytics.routes import ROUTE_NAME_KEY, resolve_route_names
from routebeat.functions import literal, named, rounded
from routebeat.models.calendars import runs_to_days
from routebeat.models.marts import DAILY_WEATHER_COLUMNS
from routebeat.models.supply import ROUTE_KEY
from routebeat.operators.joins import lookup_join
from routebeat.operators.ordering import over
from routebeat.operators.unions import union_all
from routebeat.period import Period


def filter_by_period(df: DataFrame, period: Period | None) -> DataFrame:
    """Filter to rows dated within `period`, or return all rows if it is None."""
    return df if period is None else df.filter(period.holds())


def build_daily_series(
    daily_mart: DataFrame, runs: DataFrame, dim_route: DataFrame
) -> DataFrame:
    """Build daily supply series per route name and per network. Network rows have a null name and include weather."""
    route_series = runs_to_days(
        lookup_join(resolve_route_names(dim_route), runs, ROUTE_KEY)
    ).selectExpr(*ROUTE_NAME_KEY, "data", "n_viagens AS viagens", "headway_med_min")
    network_series = daily_mart.selectExpr(
        "feed_id",
        "data",
        "total_viagens AS viagens",
        "headway_med_min",
        "n_linhas_ativas",
        *DAILY_WEATHER_COLUMNS,
    )
    return union_all([route_series, network_series])


def build_route_series(
    route_days: DataFrame, feed_id: int | None = None, route_id: str | None = None
) -> DataFrame:
    """Build each route's daily series, numbered by `day_no`. The optional id filters are pushed down to the scan."""
    predicates = [
        f"{key} = {literal(value)}"
        for key, value in zip(ROUTE_KEY, (feed_id, route_id))
        if value is not None
    ]
    filtered = route_days.filter(" AND ".join(["route_id IS NOT NULL", *predicates]))
    day_no = f"row_number() {over(ROUTE_KEY, ['data'])} AS day_no"
    return filtered.selectExpr(
        *ROUTE_KEY, "data", day_no, "n_viagens", "headway_med_min"
    )


def compute_half_period_change(
    daily_series: DataFrame, keys: Sequence[str], supply_col: str
) -> DataFrame:
    """Compute the mean supply and headway of each daily series, and their change from the first half to the second.

    With an odd number of days, the second half gets the extra day. A single-day series has a change of 0.
    """

    def delta_sql(column: str) -> str:
        return (
            f"avg(if(is_recent, {column}, NULL)) - avg(if(is_recent, NULL, {column}))"
        )

    metrics = {
        "oferta_media": f"avg({supply_col})",
        "headway_medio": "avg(headway_med_min)",
        "oferta_recente": f"avg(if(is_recent, {supply_col}, NULL))",
        "oferta_delta": f"if(count(*) = 1, 0D, {delta_sql(supply_col)})",
        "headway_delta": f"""CASE
            WHEN count(*) = 1 THEN 0D
            WHEN count(*) = count(headway_med_min) THEN {delta_sql("headway_med_min")}
        END""",
    }
    is_recent = f"row_number() {over(keys, ['data'])} > count(*) {over(keys)} div 2 AS is_recent"
    return (
        daily_series.selectExpr("*", is_recent)
        .groupBy(*keys)
        .agg(
            *named(
                n_dias="count(*)",
                **{name: rounded(expr, 2) for name, expr in metrics.items()},
            )
        )
    )
