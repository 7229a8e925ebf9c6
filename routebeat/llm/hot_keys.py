"""Skew-aware per-key aggregates: the few hot keys are broadcast, and only the rest are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routebeat.functions import named
from routebeat.operators.ordering import over
from routebeat.session import get_shuffle_partitions
from routebeat.workspace import materialize

MIN_COUNTERS = 1_000
# The maximum summary size that `freqItems` supports.
MAX_COUNTERS = 10_000
COUNTERS_PER_PARTITION = 4


def find_heavy_hitters(
    df: DataFrame, key: str, counters: int | None = None, **totals: str
) -> DataFrame:
    """Return repeated keys found in more than 1/`counters` of the rows, with `group_size` and the `totals` aggregates.

    `freqItems` builds a Misra-Gries summary per partition and merges them, producing candidates with no false
    negatives. A second pass counts the candidates exactly and drops false positives. Fewer than `counters` keys
    can remain, so the result has a broadcast hint. With the default `counters`, no other key is frequent enough
    to skew a shuffle.

    `df` is scanned twice and should be materialized. Keys must not be null.
    """
    n_partitions = get_shuffle_partitions(df.sparkSession)
    counters = counters or min(
        MAX_COUNTERS, max(MIN_COUNTERS, COUNTERS_PER_PARTITION * n_partitions)
    )
    # A single task merges the summaries, so bound their number by cluster size rather than input size.
    hashed = df.selectExpr("*", f"xxhash64({key}) AS mark").coalesce(n_partitions)
    candidates = hashed.stat.freqItems(["mark"], 1 / counters).selectExpr(
        "explode(mark_freqItems) AS mark"
    )
    grouped = hashed.join(F.broadcast(candidates), "mark", "left_semi").groupBy(key)
    aggregated = grouped.agg(*named(group_size="count(*)", **totals))
    return F.broadcast(
        materialize(
            aggregated.filter(
                f"group_size > {max(1, df.count() // counters)}"
            ).coalesce(1)
        )
    )


def with_group_totals(
    df: DataFrame, key: str, counters: int | None = None, **totals: str
) -> DataFrame:
    """Add per-key `group_size` and `totals` aggregates to every row; see `find_heavy_hitters`."""
    hot_keys = find_heavy_hitters(df, key, counters, **totals)
    window_exprs = {
        name: f"{agg} {over([key])}"
        for name, agg in {"group_size": "count(*)", **totals}.items()
    }
    non_hot_rows = df.join(hot_keys, key, "left_anti").select(
        "*", *named(**window_exprs)
    )
    return non_hot_rows.unionByName(df.join(hot_keys, key))
