"""Partition rows with a k-d tree whose leaves are shards, balanced by bytes and clustered by metadata.

Readers that filter on a dimension can then skip most shards. All cells in a level are split together, each at the
exact weighted median of its widest dimension. Medians are found by iterative histogram refinement, so building the
tree never sorts or shuffles input rows, and the driver holds only one row per cell.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from routebeat.functions import named
from routebeat.llm.frames import SIZE, pack_rows, unpack_rows
from routebeat.operators.ordering import over
from routebeat.sinks.tables import write_table
from routebeat.sources.tables import local_table
from routebeat.workspace import materialize

BINS = 1024
# A cell is identified by the lowest id among the shards it will be split into.
SEARCH_SCHEMA = "shard int, axis int, wanted bigint, low double, high double, tie_low double, tie_high double"
CUT_SCHEMA = "shard int, axis int, median double, median_tie double, goes_up boolean, upper_shard int"
# Breaks ties between rows with the same dimension value, so that even a single hot key is split evenly.
TIE_BREAKER = "double(xxhash64(doc_id))"


@dataclass(frozen=True)
class KdTree:
    """The SQL expression for a row's coordinates (`point`) and the cuts per level, fewer than `n_shards` in total."""

    point: str
    n_shards: int
    levels: Sequence[Sequence[dict]]


def _coordinate(df: DataFrame, dimension: str) -> str:
    """Build a SQL coordinate expression. Numbers keep their order, with null and NaN as 0; other types are hashed."""
    if isinstance(df.selectExpr(dimension).schema[0].dataType, NumericType):
        return f"greatest(-1e300D, least(1e300D, coalesce(nanvl(double({dimension}), 0D), 0D)))"
    return f"double(xxhash64({dimension}))"


def _collect_bounding_boxes(points: DataFrame, n_axes: int) -> list[Row]:
    widths = ", ".join(
        f"max(point[{axis}]) - min(point[{axis}])" for axis in range(n_axes)
    )
    lows, highs = (
        ", ".join(f"{agg_func}(point[{axis}])" for axis in range(n_axes))
        for agg_func in ("min", "max")
    )
    extent = named(
        widths=f"array({widths})", lows=f"array({lows})", highs=f"array({highs})"
    )
    totals = named(weight="sum(weight)", tie_low="min(tie)", tie_high="max(tie)")
    return points.groupBy("shard").agg(*extent, *totals).collect()


def _init_median_search(box: Row, root: Row, n_leaves: int) -> dict:
    """Initialise a cell's median search on its widest axis, measuring widths relative to the root bounding box."""
    relative_widths = [
        width / root_width if root_width else 0
        for width, root_width in zip(box.widths, root.widths)
    ]
    axis = relative_widths.index(max(relative_widths))
    target_weight = box.weight * (n_leaves // 2) // n_leaves
    return box.asDict() | {
        "axis": axis,
        "wanted": target_weight,
        "low": box.lows[axis],
        "high": box.highs[axis],
    }


def _narrow_searches(points: DataFrame, searches: Sequence[dict]) -> list[dict]:
    """Narrow each search to the first histogram bin where the cumulative weight exceeds the target (`wanted`)."""
    in_range = (
        points.join(
            F.broadcast(local_table(points.sparkSession, SEARCH_SCHEMA, searches)),
            "shard",
        )
        .selectExpr("*", "point[axis] AS value")
        .filter("value BETWEEN low AND high AND tie BETWEEN tie_low AND tie_high")
    )
    fraction = "coalesce(try_divide(value - low, high - low), try_divide(tie - tie_low, tie_high - tie_low), 0)"
    bins = in_range.groupBy(
        "shard", "axis", "wanted", *named(bin=f"floor({BINS} * {fraction})")
    ).agg(
        *named(
            weight="sum(weight)",
            low="min(value)",
            high="max(value)",
            tie_low="min(tie)",
            tie_high="max(tie)",
        )
    )
    remaining_weight = F.expr(
        f"wanted + weight - sum(weight) {over(['shard'], ['bin'])}"
    )
    median_bins = bins.withColumn("wanted", remaining_weight).filter(
        "wanted >= 0 AND wanted < weight"
    )
    return [row.asDict() for row in median_bins.collect()]


def _find_weighted_medians(points: DataFrame, searches: Sequence[dict]) -> list[dict]:
    """Narrow each search to a single point and assign that point to the side that minimises the imbalance."""
    medians = []
    while searches:
        narrowed = _narrow_searches(points, searches)
        searches = []
        for search in narrowed:
            if (search["low"], search["tie_low"]) == (
                search["high"],
                search["tie_high"],
            ):
                is_upper = 2 * search["wanted"] < search["weight"]
                medians.append(
                    search
                    | {
                        "median": search["low"],
                        "median_tie": search["tie_low"],
                        "goes_up": is_upper,
                    }
                )
            else:
                searches.append(search)
    return medians


def _apply_cuts(points: DataFrame, cuts: Sequence[dict]) -> DataFrame:
    is_upper = """CASE WHEN get(point, axis) != median THEN get(point, axis) > median
        WHEN tie != median_tie THEN tie > median_tie ELSE goes_up END"""
    joined = points.join(
        F.broadcast(local_table(points.sparkSession, CUT_SCHEMA, cuts)), "shard", "left"
    )
    return joined.withColumn(
        "shard", F.expr(f"if({is_upper}, upper_shard, shard)")
    ).select(*points.columns)


def build_tree(
    df: DataFrame,
    dimensions: Sequence[str],
    target_bytes: int | None = None,
    n_shards: int | None = None,
    size: str = SIZE,
) -> KdTree:
    """Build a k-d tree by splitting on the `dimensions` expressions until each leaf holds about `target_bytes`.

    If `n_shards` is given instead, the target is the total size divided by `n_shards`. A cell with an odd leaf count
    is split proportionally. Rows are never split, so a leaf may miss the target by about the size of its largest
    row. A `size` that is null or below 1 is treated as 1. Duplicate rows go to the same shard, and shards may be
    empty when there are too few rows.
    """
    if (
        (target_bytes is None) == (n_shards is None)
        or (target_bytes or n_shards or 0) < 1
        or not dimensions
    ):
        raise ValueError(
            "Give at least one dimension, and either a positive target_bytes or a positive n_shards"
        )
    point = (
        f"array({', '.join(_coordinate(df, dimension) for dimension in dimensions)})"
    )
    points = materialize(
        df.select(
            *named(
                point=point,
                tie=TIE_BREAKER,
                weight=f"greatest(bigint({size}), 1)",
                shard="0",
            )
        )
    )
    roots = boxes = _collect_bounding_boxes(points, len(dimensions))
    n_shards = n_shards or max(
        1, math.ceil(sum(root.weight for root in roots) / target_bytes)
    )
    n_leaves, levels = {0: n_shards}, []
    while searches := [
        _init_median_search(box, roots[0], n_leaves[box.shard])
        for box in boxes
        if n_leaves[box.shard] > 1
    ]:
        cuts = _find_weighted_medians(points, searches)
        for cut in cuts:
            shard = cut["shard"]
            count = n_leaves[cut["shard"]]
            cut["upper_shard"] = shard + count // 2
            n_leaves |= {shard: count // 2, cut["upper_shard"]: count - count // 2}
        levels.append(cuts)
        if len(n_leaves) == n_shards:
            break
        points = materialize(_apply_cuts(points, cuts))
        boxes = _collect_bounding_boxes(points, len(dimensions))
    return KdTree(point, n_shards, levels)


def with_shard(df: DataFrame, tree: KdTree) -> DataFrame:
    """Add a zero-based `shard` column without a shuffle. `df` need not be the data the tree was built on."""
    points = pack_rows(df, point=tree.point, tie=TIE_BREAKER, shard="0")
    for cuts in tree.levels:
        points = _apply_cuts(points, cuts)
    return unpack_rows(points, "shard")


def with_slot(sharded: DataFrame) -> DataFrame:
    """Add `slot`, a zero-based row number within each shard ordered by `doc_id`, consecutive even for duplicate rows.

    Rows are numbered within balanced range partitions, then adjusted by one offset per (shard, partition) pair.
    """
    order = ["shard", F.asc_nulls_last("doc_id")]
    sorted_df = (
        pack_rows(sharded, shard="shard", doc_id="doc_id")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
    )
    id_cols = named(
        slice="spark_partition_id()", serial="monotonically_increasing_id()"
    )
    numbered = materialize(sorted_df.select("*", *id_cols))
    offsets = (
        numbered.groupBy("shard", "slice")
        .agg(*named(n_rows="count(*)", first_serial="min(serial)"))
        .select(
            "shard",
            "slice",
            *named(
                shift=f"sum(n_rows) {over(['shard'], ['slice'])} - n_rows - first_serial"
            ),
        )
    )
    with_offsets = numbered.join(F.broadcast(offsets), ["shard", "slice"])
    return unpack_rows(with_offsets.selectExpr("row", "serial + shift AS slot"), "slot")


def write_shards(
    df: DataFrame, tree: KdTree, output_dir: str, name: str = "shards"
) -> DataFrame:
    """Write a Parquet table with one partition and file per shard, sorted by `doc_id`, and return the written rows."""
    sharded = with_shard(df, tree).repartitionById(tree.n_shards, "shard")
    return write_table(
        sharded.sortWithinPartitions("shard", F.asc_nulls_last("doc_id")),
        output_dir,
        name,
        ["shard"],
    )
