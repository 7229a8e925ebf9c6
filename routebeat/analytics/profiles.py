"""Fast profiling of the largest tables, per feed and overall. The overall row has a null feed_id."""

from __future__ import annotations

from pyspark.sql import DataFrame

from routebeat.functions import named
from routebeat.models.marts import stop_passages
from routebeat.operators.unions import union_all

# 2^13 registers give a standard error of about 1.2%, and near-exact counts at low cardinality.
HLL_REGISTER_BITS = 13
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def estimate_network_size(stop_times: DataFrame) -> DataFrame:
    """Estimate distinct stops, trips and stop-trip pairs with HyperLogLog. Only the sketches are shuffled."""
    metric_keys = {
        "n_stops": ["stop_id"],
        "n_trips": ["trip_id"],
        "n_pairs": ["stop_id", "trip_id"],
    }

    def build_sketch_sql(key_cols: list[str]) -> str:
        all_not_null = " AND ".join(f"{column} IS NOT NULL" for column in key_cols)
        return f"hll_sketch_agg(if({all_not_null}, xxhash64(feed_id, {', '.join(key_cols)}), NULL), {HLL_REGISTER_BITS})"

    feed_sketches = stop_times.groupBy("feed_id").agg(
        *named(
            n_rows="count(*)",
            **{
                name: build_sketch_sql(key_cols)
                for name, key_cols in metric_keys.items()
            },
        )
    )
    union_exprs = {name: f"hll_union_agg({name})" for name in metric_keys}
    overall_sketches = feed_sketches.agg(
        *named(n_rows="coalesce(sum(n_rows), 0)", **union_exprs)
    )
    estimate_exprs = (
        f"coalesce(hll_sketch_estimate({name}), 0) AS {name}" for name in metric_keys
    )
    return union_all([feed_sketches, overall_sketches]).selectExpr(
        "feed_id", "n_rows", *estimate_exprs
    )


def estimate_headway_quantiles(route_days: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 planned headway over all route-days, using mergeable quantile summaries."""
    quantiles_sql = f"percentile_approx(headway_med_min, array(0.5D, 0.9D, 0.99D), {QUANTILE_ACCURACY})"
    return (
        route_days.filter("headway_med_min IS NOT NULL")
        .rollup("feed_id")
        .agg(*named(n_route_days="count(*)", quantiles=quantiles_sql))
        .selectExpr(
            "feed_id",
            "n_route_days",
            "quantiles[0] AS p50",
            "quantiles[1] AS p90",
            "quantiles[2] AS p99",
        )
    )


def find_dominant_stops(stop_times: DataFrame, min_share: float) -> DataFrame:
    """Find the stops that account for at least `min_share` of stop visits across all feeds.

    The counts are exact. They are partially aggregated before the shuffle and merged in parallel, whereas
    frequent-items sketches from all input partitions would have to be merged in a single task.
    """
    total = stop_times.selectExpr("count(stop_id)").scalar()
    return (
        stop_passages(stop_times)
        .withColumn("n_total", total)
        .filter(f"n_passagens >= n_total * {min_share}BD")
    )
