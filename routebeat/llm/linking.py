"""Link similar members within groups of any size, without materializing all pairs.

Each group is split into blocks of bounded weight. A task compares the members of one *tile* (one or two blocks)
and emits a single edge per member, to the root of its connected component in that tile. Most groups fit in one block.

In larger groups, each block is first compared together with a few anchors sampled from the whole group. Members
that reach the group's dominant root this way are already connected and need no comparison with each other. Only the
remaining unmatched members are compared against every block. The cost is therefore linear for a huge group of
near-duplicates, and no connection is missed in any group.

If a group has very many unmatched members, its tile count would grow quadratically with its size. The caller can
supply a finer grouping to use for the members of such groups instead.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Sequence
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from routebeat.functions import named
from routebeat.llm.hot_keys import with_group_totals
from routebeat.operators.joins import lookup_join
from routebeat.session import get_shuffle_partitions
from routebeat.workspace import materialize

# The total weight of a group's anchors is about the block weight divided by this value.
ANCHOR_DIVISOR = 16
# Groups with more than this many blocks of unmatched members are eligible for regrouping.
LARGE_GROUP_BLOCKS = 16
ROOT_COLUMNS = ["group", "node", "weight", "n_blocks", "root"]
ROWS_PER_BATCH = 4096

Compare = Callable[[Sequence[bytes]], np.ndarray]
Regroup = Callable[[DataFrame], DataFrame]


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each member's connected component, given a symmetric adjacency matrix."""
    np.fill_diagonal(adjacency, True)
    roots = adjacency.argmax(axis=1)
    while roots.any():
        min_roots = np.min(
            np.broadcast_to(roots, adjacency.shape),
            axis=1,
            where=adjacency,
            initial=len(roots),
        )
        if np.array_equal(min_roots, roots):
            break
        np.minimum.at(min_roots, roots, min_roots.copy())
        roots = min_roots[min_roots]
    return roots


def _compare_tiles(
    members: DataFrame, tiles_expr: str, payloads: DataFrame, compare: Compare
) -> DataFrame:
    """Replicate each member to the tiles in `tiles_expr` and return its `root` in each, preferring anchors as roots."""

    def assign_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for _, tile in itertools.groupby(rows, itemgetter(0, 1)):
            _, groups, nodes, weights, n_blocks, contents = zip(*tile)
            yield from zip(
                groups,
                nodes,
                weights,
                n_blocks,
                [nodes[i] for i in _find_component_roots(compare(contents))],
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in itertools.batched(assign_roots(batches), ROWS_PER_BATCH):
            yield pa.record_batch(list(np.array(rows, np.int64).T), ROOT_COLUMNS)

    return (
        members.join(payloads, "node")
        .selectExpr("*", f"explode({tiles_expr}) AS tile")
        .repartition(get_shuffle_partitions(members.sparkSession), "group", "tile")
        .sortWithinPartitions("group", "tile", "is_follower", "node")
        .select("tile", "group", "node", "weight", "n_blocks", "payload")
        .mapInArrow(
            process_partition, ", ".join(f"{name} bigint" for name in ROOT_COLUMNS)
        )
    )


def _find_unresolved_groups(members: DataFrame, block_weight: int) -> DataFrame:
    """Return each unresolved group's `main_root` and its matched (n_settled) and unmatched (n_strays) block counts."""
    return (
        members.groupBy("group", "root")
        .agg(*named(weight="sum(weight)"))
        .groupBy("group")
        .agg(
            *named(
                main_root="max(struct(weight, root)).root",
                n_strays=f"ceil((sum(weight) - max(weight)) / {block_weight})",
                n_settled=f"ceil(max(weight) / {block_weight})",
            )
        )
        .filter("n_strays > 0")
    )


def _resolve_unmatched_roots(
    members: DataFrame, groups: DataFrame, payloads: DataFrame, compare: Compare
) -> DataFrame:
    """Assign each group's unmatched members to its first blocks, and compare each of those with every other block."""
    block_expr = "if(root = main_root, n_strays + pmod(xxhash64(node), n_settled), pmod(xxhash64(node), n_strays))"
    assigned = lookup_join(members, groups, ["group"], spread_by="node").select(
        "*",
        *named(block=block_expr, n_blocks="n_strays + n_settled", is_follower="true"),
    )
    other_blocks = "array_remove(sequence(0L, if(block < n_strays, n_blocks, n_strays) - 1), block)"
    tiles_expr = f"transform({other_blocks}, partner -> least(block, partner) * n_blocks + greatest(block, partner))"
    return _compare_tiles(assigned, tiles_expr, payloads, compare)


def link_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    compare: Compare,
    block_weight: int,
    regroup: Regroup | None = None,
) -> DataFrame:
    """Return edges (node, other) with exactly the same connected components as the within-group similarity graph.

    `members` has integer columns group, node and weight, and `payloads` has node and a binary payload; both are
    scanned more than once and should be materialized. `compare` maps payloads to a boolean similarity matrix.
    `regroup` maps a DataFrame of nodes to (group, node) rows in which every similar pair shares a group.
    """
    groups = with_group_totals(
        members, "group", total_weight="sum(weight)", first_node="min(node)"
    )
    candidates = (
        groups.filter("group_size > 1")
        .select("*", *named(n_blocks=f"ceil(total_weight / {block_weight})"))
        .select(
            "group",
            "node",
            "weight",
            "n_blocks",
            *named(
                is_follower=f"node > first_node AND pmod(xxhash64(node), {ANCHOR_DIVISOR} * n_blocks) > 0"
            ),
        )
    )
    tiles_expr = "if(is_follower, array(pmod(xxhash64(node), n_blocks)), sequence(0L, n_blocks - 1))"
    roots = materialize(
        _compare_tiles(candidates, tiles_expr, payloads, compare).filter(
            "node != root OR n_blocks > 1"
        )
    )
    edges = roots.selectExpr("node", "root AS other")
    multi_block_roots = roots.filter("n_blocks > 1")
    if multi_block_roots.isEmpty():
        return edges

    min_roots = multi_block_roots.groupBy("group", "node").agg(
        *named(weight="max(weight)", root="min(root)")
    )
    unresolved = materialize(_find_unresolved_groups(min_roots, block_weight))
    needs_regroup = f"n_strays > {LARGE_GROUP_BLOCKS}" if regroup else "false"
    to_compare = unresolved.filter(f"NOT {needs_regroup}")
    to_regroup = unresolved.filter(needs_regroup)
    if not to_compare.isEmpty():
        edges = edges.union(
            _resolve_unmatched_roots(min_roots, to_compare, payloads, compare).select(
                "node", "root"
            )
        )
    if not to_regroup.isEmpty():
        large_group_members = lookup_join(
            multi_block_roots, to_regroup, ["group"], "left_semi", spread_by="node"
        )
        weights = materialize(
            large_group_members.groupBy("node").agg(*named(weight="max(weight)"))
        )
        regrouped = materialize(regroup(weights.select("node")).join(weights, "node"))
        edges = edges.union(
            link_within_groups(regrouped, payloads, compare, block_weight)
        )
    return edges
