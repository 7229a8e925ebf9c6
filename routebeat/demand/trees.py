"""Histogram-based gradient boosting, with one Spark aggregation over all rows per level of each tree."""

from __future__ import annotations

import json
import math
import operator
import time
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession

from routebeat.demand.bins import (
    TREES_PER_DRAW,
    Block,
    Box,
    BinEncoding,
    BlockLayout,
    Sample,
    box_totals,
    corrected,
    root_totals,
    sample_of,
)
from routebeat.operators.tasks import freeze_worker_gc
from routebeat.sinks import files
from routebeat.workspace import prepare_checkpoints, shared_folder

# As in Spark ML, every tree after the first fits the negative gradient of the squared error: twice the residual.
GRADIENT_SCALE = 2.0
# Gains within this relative tolerance tie and the first is chosen, so floating-point error never decides a split.
TIE_TOLERANCE = 1e-9
TOTALS_PER_MERGE = 64
# Above this fraction of rows, checking every row against a box's bounds is cheaper than looking up the rows inside it.
LARGE_SHARE = 0.05

NODE_SCHEMA = (
    "treeID int, nodeData struct<id int, prediction double, impurity double, impurityStats array<double>, "
    "rawCount bigint, gain double, leftChild int, rightChild int, "
    "split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"
)


@dataclass
class Node:
    """A node covering the sampled rows in a box. A tree is a list of nodes, with children at `left` and `left + 1`."""

    box: Box
    n_rows: float
    error_sum: float
    left: int | None = None
    feature: int = -1
    last_left_bin: int = -1
    gain: float = -1.0

    @property
    def mean_error(self) -> float:
        """Mean residual, rounded to float32 to match the precision of the stored residuals."""
        return float(np.float32(self.error_sum / max(self.n_rows, 1)))


def _sum_over_partitions(
    samples: RDD[Sample], totals: Callable[..., np.ndarray], *args: object
) -> np.ndarray:
    """Apply `totals` to each partition's samples and sum the results."""

    def aggregate_partition(partition: Iterable[Sample]) -> list[np.ndarray]:
        freeze_worker_gc()
        return [totals(partition, *args)]

    depth = max(1, math.ceil(math.log(samples.getNumPartitions(), TOTALS_PER_MERGE)))
    return samples.mapPartitions(aggregate_partition).treeReduce(operator.add, depth)


def _is_large(node: Node, tree: list[Node]) -> bool:
    return node.n_rows > LARGE_SHARE * tree[0].n_rows


def _root_histogram(samples: RDD[Sample], coding: BinEncoding) -> np.ndarray:
    """Compute row counts and residual sums by feature and bin over all sampled rows."""
    counts, sums = _sum_over_partitions(
        samples, root_totals, (coding.n_columns, coding.n_codes)
    )
    return np.array([coding.by_bin(counts), coding.by_bin(sums)])


def _histograms(
    samples: RDD[Sample], coding: BinEncoding, tree: list[Node], boxes: Sequence[Box]
) -> np.ndarray:
    """Compute sampled row counts and residual sums by feature and bin for each of the given leaf boxes."""
    large_boxes = [
        node.box for node in tree if node.left is None and _is_large(node, tree)
    ]
    excluded_bounds = [coding.bounds(box) for box in large_boxes if box not in boxes]
    totals = _sum_over_partitions(
        samples, box_totals, coding.masks(boxes), len(boxes), excluded_bounds
    )
    return np.array(
        [[coding.by_bin(counts), coding.by_bin(sums)] for counts, sums in totals]
    )


def _split_node(tree: list[Node], node: Node, histogram: np.ndarray) -> list[Node]:
    """Split a node to maximize variance reduction. Return its two children, or [] if no split has positive gain."""
    left_stats = histogram.cumsum(axis=2)
    right_stats = left_stats[:, :, -1:] - left_stats
    mean_diff = left_stats[1] / np.maximum(left_stats[0], 1) - right_stats[
        1
    ] / np.maximum(right_stats[0], 1)
    gains = left_stats[0] * right_stats[0] * mean_diff**2
    if not gains.max() > 0:
        return []
    feature, bin_no = divmod(
        int(np.argmax(gains >= gains.max() * (1 - TIE_TOLERANCE))), gains.shape[1]
    )
    node.left, node.feature, node.last_left_bin = len(tree), feature, bin_no
    node.gain = float(gains[feature, bin_no]) / node.n_rows**2
    span = node.box[feature]
    for bins, stats in (
        (range(span.start, bin_no + 1), left_stats),
        (range(bin_no + 1, span.stop), right_stats),
    ):
        tree.append(
            Node(
                (*node.box[:feature], bins, *node.box[feature + 1 :]),
                *stats[:, feature, bin_no].tolist(),
            )
        )
    return tree[-2:]


def _grow_tree(samples: RDD[Sample], coding: BinEncoding, max_depth: int) -> list[Node]:
    """Grow one tree. Aggregate only the smaller child of each split and derive its sibling by histogram subtraction."""
    root_hist = _root_histogram(samples, coding)
    tree = [Node(coding.whole, *root_hist[:, 0].sum(axis=1).tolist())]
    level = [(tree[0], root_hist)]
    for depth in range(1, max_depth + 1):
        splits = [
            (parent_hist, *sorted(children, key=lambda child: child.n_rows))
            for node, parent_hist in level
            if (children := _split_node(tree, node, parent_hist))
        ]
        if depth == max_depth or not splits:
            break
        child_hists, level = (
            _histograms(
                samples, coding, tree, [small_child.box for _, small_child, _ in splits]
            ),
            [],
        )
        for (parent_hist, small_child, large_child), child_hist in zip(
            splits, child_hists
        ):
            level += [
                (small_child, child_hist),
                (large_child, parent_hist - child_hist),
            ]
    return tree


def _grow(blocks: RDD[Block], coding: BinEncoding, max_depth: int) -> list[Node]:
    """Grow one tree from rows pre-aggregated by cell and cached, so each level scans only the cells."""
    samples = blocks.map(sample_of).persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        return _grow_tree(samples, coding, max_depth)
    finally:
        samples.unpersist()


def _build_correction(
    coding: BinEncoding, tree: list[Node], rate: float
) -> tuple[list, list, list[float]]:
    """Return a tree's large-leaf bounds, leaf masks and scaled leaf values, in the format `corrected` expects."""
    large_leaves = [
        node for node in tree if node.left is None and _is_large(node, tree)
    ]
    small_leaves = [
        node for node in tree if node.left is None and not _is_large(node, tree)
    ]
    leaf_values = [rate * leaf.mean_error for leaf in large_leaves + small_leaves]
    return (
        [coding.bounds(leaf.box) for leaf in large_leaves],
        coding.masks([leaf.box for leaf in large_leaves + small_leaves]),
        leaf_values,
    )


def _update_residuals(blocks: RDD[Block], correction: tuple) -> RDD[Block]:
    """Prepare blocks for the next tree by updating the residuals and dropping the previous tree's sample mask."""

    def update_block(block: Block) -> Block:
        block_id, codes, residuals, sample_masks = block
        return (
            block_id,
            codes,
            corrected(codes, residuals, *correction),
            sample_masks[1:],
        )

    return blocks.map(update_block, preservesPartitioning=True)


class BinnedGBTRegressor(GBTRegressor):
    """A `GBTRegressor` for squared error loss and numeric features, read from the `values` struct and binned by `edges`.

    It uses the same split and leaf rules and returns the same model type, but scans arrays of a few bytes
    per row instead of several objects per row. Only the constructor's parameters are supported.
    """

    def __init__(
        self,
        edges: list[list[float]],
        maxIter: int,
        maxDepth: int,
        stepSize: float,
        subsamplingRate: float,
        seed: int,
    ) -> None:
        super().__init__(
            maxIter=maxIter,
            maxDepth=maxDepth,
            stepSize=stepSize,
            subsamplingRate=subsamplingRate,
            seed=seed,
        )
        if (
            maxIter < 1
            or maxDepth < 0
            or not 0 < stepSize <= 1
            or not 0 < subsamplingRate <= 1
        ):
            raise ValueError(
                "Boosting needs a tree, a depth from 0, and a rate and a share above 0 and up to 1"
            )
        self.coding = BinEncoding(edges)

    def _fit(self, dataset: DataFrame) -> GBTRegressionModel:
        spark = dataset.sparkSession
        prepare_checkpoints(spark)
        layout = BlockLayout(dataset, self.coding)
        blocks = prev_blocks = next_blocks = layout.blocks
        tree_nos = range(self.getMaxIter())
        trees = []
        last_checkpoint = None
        try:
            for tree_no in tree_nos:
                if tree_no % TREES_PER_DRAW == 0:
                    tree_batch = tree_nos[tree_no : tree_no + TREES_PER_DRAW]
                    next_blocks = layout.with_draws(
                        next_blocks,
                        self.getSubsamplingRate(),
                        self.getSeed() % 2**64,
                        tree_batch,
                    )
                prev_blocks, blocks = blocks, next_blocks.persist(
                    StorageLevel.MEMORY_AND_DISK_DESER
                )
                if tree_no % self.getCheckpointInterval() == 0:
                    blocks.checkpoint()
                trees.append(_grow(blocks, self.coding, self.getMaxDepth()))
                prev_blocks.unpersist()
                if blocks.isCheckpointed():
                    if last_checkpoint:
                        files.remove_checkpoint(spark, last_checkpoint)
                    last_checkpoint = blocks
                correction = _build_correction(
                    self.coding, trees[-1], math.prod(self._scale_and_weight(tree_no))
                )
                next_blocks = _update_residuals(blocks, correction)
        finally:
            layout.release()
            prev_blocks.unpersist()
            blocks.unpersist()
            if last_checkpoint:
                files.remove_checkpoint(spark, last_checkpoint)
        return self._as_model(spark, trees)

    def _scale_and_weight(self, tree_no: int) -> tuple[float, float]:
        return (GRADIENT_SCALE, self.getStepSize()) if tree_no else (1.0, 1.0)

    def _node_row(self, tree_no: int, node_no: int, node: Node) -> tuple:
        scale, _ = self._scale_and_weight(tree_no)
        if node.left is None:
            split = (-1.0, -1, -1, (-1, [], -1))
        else:
            threshold = self.coding.edges[node.feature][node.last_left_bin]
            split = (
                scale**2 * node.gain,
                node.left,
                node.left + 1,
                (node.feature, [threshold], -1),
            )
        # Node impurity (variance) is not needed for splits, predictions or feature importances, so it is left as NaN.
        impurity_stats = [node.n_rows, scale * node.error_sum, math.nan]
        return tree_no, (
            node_no,
            scale * node.mean_error,
            math.nan,
            impurity_stats,
            int(node.n_rows),
            *split,
        )

    def _as_model(
        self, spark: SparkSession, trees: list[list[Node]]
    ) -> GBTRegressionModel:
        """Save the trees in Spark ML's model format and load them, the only way to build a model from existing trees."""

        def build_metadata(class_name: str, params: dict) -> str:
            header = {
                "class": f"org.apache.spark.ml.regression.{class_name}",
                "sparkVersion": spark.version,
            }
            sizes = {"numFeatures": len(self.coding.edges), "numTrees": len(trees)}
            param_fields = {
                "uid": self.uid,
                "paramMap": {"impurity": "variance", **params},
                "defaultParamMap": {},
            }
            return json.dumps(
                {
                    **header,
                    **sizes,
                    **param_fields,
                    "timestamp": time.time_ns() // 10**6,
                }
            )

        model_json = build_metadata(
            "GBTRegressionModel",
            {p.name: self.getOrDefault(p) for p in self.params if self.isSet(p)},
        )
        tree_json = build_metadata("DecisionTreeRegressionModel", {})
        tree_rows = [
            (tree_no, tree_json, self._scale_and_weight(tree_no)[1])
            for tree_no in range(len(trees))
        ]
        node_rows = [
            self._node_row(tree_no, *node)
            for tree_no, tree in enumerate(trees)
            for node in enumerate(tree)
        ]
        with files.passing_folder(spark, shared_folder(spark)) as temp_dir:
            for subdir, file_format, rows, schema in (
                ("metadata", "text", [(model_json,)], "value string"),
                (
                    "treesMetadata",
                    "parquet",
                    tree_rows,
                    "treeID int, metadata string, weights double",
                ),
                ("data", "parquet", node_rows, NODE_SCHEMA),
            ):
                spark.createDataFrame(rows, schema).repartition(1).write.save(
                    f"{temp_dir}/{subdir}", file_format
                )
            return GBTRegressionModel.load(temp_dir)
