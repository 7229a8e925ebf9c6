"""Stop analytics: activity rankings, service levels and map layers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from routebeat.analytics import route_sets
from routebeat.functions import named, rounded
from routebeat.models.calendars import SERVICE_KEY
from routebeat.models.marts import STOP_KEY
from routebeat.models.supply import TRIP_KEY
from routebeat.operators.joins import lookup_join, shuffled_join
from routebeat.operators.ordering import over, top_per_group, with_rank
from routebeat.period import Period
from routebeat.workspace import materialize

MAX_MAP_STOPS = 1500
CELL_MICRODEGREES = 10_000
HAS_COORDINATES = "stop_lat IS NOT NULL AND stop_lon IS NOT NULL"


def _with_passages(stops: DataFrame, passages: DataFrame) -> DataFrame:
    return lookup_join(stops, passages, STOP_KEY, "left").fillna(0, ["n_passagens"])


def _intensity_sql(value: str, max_value: str) -> str:
    return f"coalesce(try_divide({value}, {max_value}), 0D) AS intensidade"


def get_busiest_stops(
    dim_stop: DataFrame, passages: DataFrame, limit: int
) -> DataFrame:
    """Return each feed's busiest stops that have coordinates, with passage counts normalized by the feed maximum."""
    geolocated = _with_passages(dim_stop.filter(HAS_COORDINATES).distinct(), passages)
    stop_cols = ("stop_id", "stop_name", "stop_lat", "stop_lon")
    order_by = ["n_passagens DESC", *(f"{column} NULLS LAST" for column in stop_cols)]
    return top_per_group(geolocated, ["feed_id"], order_by, limit).selectExpr(
        "feed_id",
        "rank_no",
        *stop_cols,
        "n_passagens",
        _intensity_sql("n_passagens", f"max(n_passagens) {over(['feed_id'])}"),
    )


def compute_map_centres(shown_stops: DataFrame) -> DataFrame:
    """Compute the median position of each feed's displayed stops. Their count is bounded, so an exact median is used."""
    return shown_stops.groupBy("feed_id").agg(
        *named(
            n_stops="count(*)",
            center_lat="median(stop_lat)",
            center_lon="median(stop_lon)",
        )
    )


def build_stop_map(dim_stop: DataFrame, passages: DataFrame, limit: int) -> DataFrame:
    """Rank each feed's geolocated stops by passage count, flag the top `limit` as `shown` and add their centre.

    Stops must be unique and have a non-null id, as in a published warehouse.
    """
    geolocated = materialize(
        _with_passages(dim_stop.filter(HAS_COORDINATES), passages).selectExpr(
            "*", "-n_passagens AS quiet"
        )
    )
    ranks = with_rank(geolocated, ["feed_id"], ["quiet", "stop_id"], "rank_no")
    ranked_stops = materialize(
        ranks.selectExpr(
            *dim_stop.columns, "n_passagens", "rank_no", f"rank_no <= {limit} AS shown"
        )
    )
    feed_maxima = ranked_stops.filter("rank_no = 1").selectExpr(
        "feed_id", "n_passagens AS peak"
    )
    feed_stats = feed_maxima.join(
        compute_map_centres(ranked_stops.filter("shown")), "feed_id", "left"
    )
    joined = lookup_join(ranked_stops, feed_stats, ["feed_id"], spread_by="stop_id")
    return joined.selectExpr(
        *ranked_stops.columns,
        _intensity_sql("n_passagens", "peak"),
        "center_lat",
        "center_lon",
    )


def build_heat_grid(dim_stop: DataFrame, passages: DataFrame) -> DataFrame:
    """Sum stop passages per 0.01-degree grid cell and add an intensity relative to the feed's busiest cell."""

    def cell_index_sql(coordinate_col: str) -> str:
        return f"int(floor(bigint(try_cast({coordinate_col} AS decimal(9, 6)) * 1000000) / {CELL_MICRODEGREES}))"

    valid_stops = dim_stop.filter(
        "stop_id IS NOT NULL AND abs(stop_lat) <= 90 AND abs(stop_lon) <= 180"
    ).drop("stop_name")
    cells = materialize(
        _with_passages(valid_stops.distinct(), passages)
        .groupBy(
            "feed_id",
            *named(
                cell_lat=cell_index_sql("stop_lat"), cell_lon=cell_index_sql("stop_lon")
            ),
        )
        .agg(*named(n_stops="count(*)", peso="sum(n_passagens)"))
    )
    feed_maxima = cells.groupBy("feed_id").agg(*named(peak="max(peso)"))
    joined = lookup_join(cells, feed_maxima, ["feed_id"], spread_by="cell_lat")
    return joined.selectExpr(*cells.columns, _intensity_sql("peso", "peak"))


def compute_service_level(
    stop_times: DataFrame, patterns: DataFrame, service_days: DataFrame, window: Period
) -> DataFrame:
    """Compute each stop's mean daily departures over the window and the number of routes serving it."""
    trip_routes = materialize(
        shuffled_join(patterns, service_days, SERVICE_KEY, spread_by="trip_id")
        .selectExpr("*", "partidas_dia * (working_days + weekend_days) AS departures")
        .groupBy(
            *TRIP_KEY, *named(route_id="if(round(departures, 6) > 0, route_id, NULL)")
        )
        .agg(*named(of_route="sum(departures)"))
    )
    trips = route_sets.assign_route_sets(trip_routes, departures="sum(of_route)")
    stop_route_sets = materialize(
        shuffled_join(
            stop_times.filter("stop_id IS NOT NULL"),
            trips,
            TRIP_KEY,
            "left",
            spread_by="stop_id",
        )
        .groupBy(*STOP_KEY, "route_set", "n_routes")
        .agg(*named(n_passagens="count(*)", departures="sum(departures)"))
    )
    daily_departures = rounded(f"coalesce(sum(departures), 0D) / {window.n_days}", 2)
    totals = stop_route_sets.groupBy(*STOP_KEY).agg(
        *named(n_passagens="sum(n_passagens)", partidas_por_dia=daily_departures)
    )
    route_counts = route_sets.count_routes(
        stop_route_sets, route_sets.get_set_members(trip_routes, trips), STOP_KEY
    )
    return totals.join(route_counts, list(STOP_KEY)).select(
        *STOP_KEY, "n_passagens", "n_linhas", "partidas_por_dia"
    )
