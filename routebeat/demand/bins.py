"""Encode training rows as blocks of binned features and compute the histograms used to grow trees.

A split only compares a value with a bin edge, so each row is reduced to a few bytes plus its current residual.
A tree node is represented as a box in feature space: one range of bins per feature.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from routebeat.demand.groups import (
    Cells,
    Groups,
    add_by_box,
    add_by_code,
    box_bits,
    cell_totals,
    grouped,
)
from routebeat.operators.tasks import task_count

# Small enough for a block's arrays to fit in the CPU cache.
BLOCK_ROWS = 65_536
PARTITIONS_PER_TASK = 32
BOXES_PER_MASK = 64
# Similar rows are co-located within pools of partitions, which bounds the slice size.
PARTITIONS_PER_POOL = 192
# Divisible by most common core counts, so slices are distributed evenly across cores.
SLICES_PER_POOL = 96
TREES_PER_DRAW = 16

type Box = tuple[range, ...]
# For each feature that constrains a box: (code column, place value of the next digit or 0, matching remainders).
type Bounds = list[tuple[int, int, range]]
# (block id, codes as cells or one array per column, per-row residuals, sample masks). There is one mask for the
# current tree and each of the next few, with one bit per row indicating whether that tree sampled the row.
type Block = tuple[tuple[int, int], Cells | np.ndarray, np.ndarray, np.ndarray | None]
# One tree's view of a block: (codes, residuals, sample mask), either per row or aggregated by cell.
type Sample = tuple[Groups | np.ndarray, np.ndarray, np.ndarray]
# (partition or slice id, arrays whose last axis indexes its rows).
type Part = tuple[int, Sequence[np.ndarray]]


def compute_bin_edges(
    rows: DataFrame, features: Sequence[str], max_bins: int
) -> list[list[float]]:
    """Compute the edges of up to `max_bins` approximately equal-frequency bins for each feature.

    Edges are midpoints between adjacent values. Edges left unused by a frequent value go to subsequent values.
    """
    values = ", ".join(f"double({feature})" for feature in features)
    counts = (
        rows.selectExpr(f"posexplode(array({values})) AS (feature, value)")
        .groupBy("feature", "value")
        .count()
    )
    full_window = "OVER (PARTITION BY feature)"
    running_window = "OVER (PARTITION BY feature ORDER BY value)"
    ranked = counts.selectExpr(
        "feature",
        "value",
        f"(lag(value) {running_window} + value) / 2 AS edge",
        f"row_number() {running_window} - 1 AS place",
        f"count(*) {full_window} AS n_values",
        f"ceil((sum(count) {running_window} - count / 2) * {max_bins} / sum(count) {full_window}) - 1 AS quantile",
    )
    binned = ranked.selectExpr(
        "*", f"place + least(0, min(quantile - place) {running_window}) AS bin"
    )
    flagged = binned.selectExpr(
        "feature",
        "edge",
        f"n_values <= {max_bins} OR bin > lag(bin) {running_window} AS starts_bin",
    )
    edges = flagged.filter("starts_bin AND edge IS NOT NULL").collect()
    return [
        sorted(row.edge for row in edges if row.feature == index)
        for index in range(len(features))
    ]


class BinEncoding:
    """Mixed-radix encoding of bin indices: features with few bins are packed as digits of one code column."""

    def __init__(self, edges: Sequence[Sequence[float]]) -> None:
        self.edges = edges
        self.whole: Box = tuple(
            range(len(feature_edges) + 1) for feature_edges in edges
        )
        self.n_codes = max(256, *map(len, self.whole))
        self.columns = []
        self.units = []
        self.bin_of_code = []
        sizes = [1] * len(edges)
        for n_bins in map(len, self.whole):
            column = next(
                index
                for index, size in enumerate(sizes)
                if size * n_bins <= self.n_codes
            )
            self.columns.append(column)
            self.units.append(sizes[column])
            self.bin_of_code.append(np.arange(self.n_codes) // sizes[column] % n_bins)
            sizes[column] *= n_bins
        self.n_columns = max(self.columns) + 1
        self.column_sizes = sizes[: self.n_columns]
        self.code_type = np.min_scalar_type(self.n_codes - 1)

    def encode(self, features: np.ndarray) -> np.ndarray:
        """Encode feature rows as packed bin codes. A value equal to an edge falls in the lower bin."""
        codes = np.zeros((self.n_columns, len(features)), int)
        for values, edges, column, stride in zip(
            features.T, self.edges, self.columns, self.units
        ):
            codes[column] += np.searchsorted(edges, values) * stride
        return codes.astype(self.code_type)

    def masks(self, boxes: Sequence[Box]) -> list[np.ndarray]:
        """Build a lookup table per batch of disjoint boxes, mapping (column, code) to one membership bit per box."""
        tables = []
        for batch in itertools.batched(boxes, BOXES_PER_MASK):
            table = np.zeros(
                (self.n_columns, self.n_codes), np.min_scalar_type(2 ** len(batch) - 1)
            )
            for bit, box in enumerate(batch):
                in_box = np.ones_like(table)
                for bin_range, column, bins in zip(box, self.columns, self.bin_of_code):
                    in_box[column] &= (bin_range.start <= bins) & (
                        bins < bin_range.stop
                    )
                table |= in_box << bit
            tables.append(table)
        return tables

    def bounds(self, box: Box) -> Bounds:
        """Convert a box to range checks on codes, which are far cheaper than per-row lookups if it has many rows."""
        bounds = []
        for bin_range, all_bins, column, stride in zip(
            box, self.whole, self.columns, self.units
        ):
            if bin_range != all_bins:
                modulus = stride * len(all_bins) % self.column_sizes[column]
                bounds.append(
                    (
                        column,
                        modulus,
                        range(bin_range.start * stride, bin_range.stop * stride),
                    )
                )
        return bounds

    def by_bin(self, by_code: np.ndarray) -> np.ndarray:
        """Convert a histogram indexed by (column, code) to one indexed by (feature, bin)."""
        features = zip(self.columns, self.bin_of_code)
        return np.array(
            [
                np.bincount(bins, by_code[column], self.n_codes)
                for column, bins in features
            ]
        )


def _encode_partitions(examples: DataFrame, encoding: BinEncoding) -> RDD[Part]:
    """Convert each partition's `values` and `label` columns to arrays of bin codes and labels."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *features, labels = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            )
            values = np.array(features, float)
            if np.isnan(values).any():
                raise ValueError("A feature of a training row is null or not a number")
            codes = encoding.encode(values.T)
            yield pa.record_batch(
                {
                    "codes": [codes.tobytes()],
                    "labels": [labels.astype(np.float32).tobytes()],
                }
            )

    def concat_batches(partition_id: int, encoded: Iterable) -> Iterator[Part]:
        if batches := list(encoded):
            codes = np.hstack(
                [
                    np.frombuffer(row.codes, code_type).reshape(n_columns, -1)
                    for row in batches
                ]
            )
            yield partition_id, (
                codes,
                np.hstack([np.frombuffer(row.labels, np.float32) for row in batches]),
            )

    code_type = encoding.code_type
    n_columns = encoding.n_columns
    flattened = examples.select("values.*", "label")
    return flattened.mapInArrow(
        encode, "codes binary, labels binary"
    ).rdd.mapPartitionsWithIndex(concat_batches)


def _argsort_by_codes(rows: Sequence[np.ndarray]) -> np.ndarray:
    """Return the indices that sort (codes, labels) by codes, with the first column as the least significant key."""
    codes, labels = rows
    return np.lexsort(codes).astype(np.min_scalar_type(len(labels)))


def _sort_by_codes(rows: Sequence[np.ndarray]) -> list[np.ndarray]:
    order = _argsort_by_codes(rows)
    return [array.take(order, axis=-1) for array in rows]


def _block_slices(n_rows: int) -> list[slice]:
    return [slice(start, start + BLOCK_ROWS) for start in range(0, n_rows, BLOCK_ROWS)]


def _cut(part: Part) -> Iterator[Block]:
    slice_id, (codes, labels) = part
    for block_index, rows in enumerate(_block_slices(len(labels))):
        yield (slice_id, block_index), grouped(codes[:, rows]), labels[rows], None


class BlockLayout:
    """Arrange examples into `blocks` that co-locate similar rows, with residuals initialized to the labels.

    Each partition is sorted by its codes and split into equal slices. Partitions have similar distributions, so
    their n-th slices cover roughly the same codes and are merged. Slices stay balanced however skewed the codes are.

    Each tree samples rows by their position in `examples`, and the sample masks go through the same sort and shuffle
    as the rows. The model is therefore independent of both the slicing and the number of tasks.
    """

    def __init__(self, examples: DataFrame, encoding: BinEncoding) -> None:
        encoded = _encode_partitions(examples, encoding)
        n_partitions = encoded.getNumPartitions()
        self._n_pools = math.ceil(n_partitions / PARTITIONS_PER_POOL)
        n_tasks = task_count(examples.sparkSession, n_partitions, PARTITIONS_PER_TASK)
        self._width = min(n_tasks, self._n_pools * SLICES_PER_POOL)
        partitions = encoded.partitionBy(self._width)
        slices = self._sliced(partitions.mapValues(_sort_by_codes))
        self._partition_orders = partitions.mapValues(_argsort_by_codes).persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )
        self._slice_orders = slices.mapValues(_argsort_by_codes).persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )
        self._draws: RDD[Part] | None = None
        self.blocks: RDD[Block] = slices.mapValues(_sort_by_codes).flatMap(
            _cut, preservesPartitioning=True
        )

    def _sliced(self, partitions: RDD[Part]) -> RDD[Part]:
        n_pools = self._n_pools

        def split_partition(partition: Part) -> Iterator[tuple[int, Part]]:
            partition_id, arrays = partition
            boundaries = [
                arrays[0].shape[-1] * index // SLICES_PER_POOL
                for index in range(SLICES_PER_POOL + 1)
            ]
            first_slice_id = partition_id % n_pools * SLICES_PER_POOL
            for slice_id, (start, end) in enumerate(
                itertools.pairwise(boundaries), first_slice_id
            ):
                if start < end:
                    yield slice_id, (
                        partition_id,
                        [array[..., start:end] for array in arrays],
                    )

        def concat_chunks(chunks: Iterable[Part]) -> list[np.ndarray]:
            sorted_chunks = [
                arrays for _, arrays in sorted(chunks, key=lambda chunk: chunk[0])
            ]
            return [np.concatenate(arrays, axis=-1) for arrays in zip(*sorted_chunks)]

        return (
            partitions.flatMap(split_partition)
            .groupByKey(self._width)
            .mapValues(concat_chunks)
        )

    def with_draws(
        self, blocks: RDD[Block], fraction: float, seed: int, tree_indices: range
    ) -> RDD[Block]:
        """Attach sample masks to the blocks for up to `TREES_PER_DRAW` trees, each sampling `fraction` of the rows."""
        bits_type = np.min_scalar_type(2 ** len(tree_indices) - 1).type

        def sample_partition(partition: tuple[int, np.ndarray]) -> Part:
            partition_id, order = partition
            bits = np.zeros(len(order), bits_type)
            for block_index, rows in enumerate(_block_slices(len(order))):
                for bit, tree_index in enumerate(tree_indices):
                    rng = np.random.default_rng(
                        [seed, tree_index, partition_id, block_index]
                    )
                    bits[rows] |= (
                        rng.random(len(bits[rows]), np.float32) < fraction
                    ) * bits_type(1 << bit)
            return partition_id, [bits.take(order)]

        def attach_masks(joined: tuple[Block, np.ndarray]) -> Block:
            (block_id, codes, residuals, _), slice_bits = joined
            bits = slice_bits[_block_slices(len(slice_bits))[block_id[1]]]
            return (
                block_id,
                codes,
                residuals,
                np.array(
                    [
                        np.packbits(bits & 1 << bit != 0)
                        for bit in range(len(tree_indices))
                    ]
                ),
            )

        self._drop_draws()
        self._draws = self._sliced(self._partition_orders.map(sample_partition))
        sorted_bits = self._draws.join(self._slice_orders, self._width).mapValues(
            lambda pair: pair[0][0].take(pair[1])
        )
        by_slice = blocks.map(
            lambda block: (block[0][0], block), preservesPartitioning=True
        )
        return by_slice.join(sorted_bits, self._width).map(
            lambda pair: attach_masks(pair[1]), preservesPartitioning=True
        )

    def _drop_draws(self) -> None:
        if self._draws:
            self._draws.cleanShuffleDependencies()

    def release(self) -> None:
        """Release the shuffle files and cached sort orders used for sampling."""
        self._drop_draws()
        self._partition_orders.unpersist()
        self._slice_orders.unpersist()


def _box_bits(codes: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Return the bit of the box containing each row, or 0 if there is none."""
    bits = np.full(codes.shape[1], np.bitwise_or.reduce(mask[0]))
    for column, table in zip(codes, mask):
        if table.min() < table.max():
            bits &= table.take(column, mode="clip")
    return bits


def _within_bounds(codes: np.ndarray, bounds: Bounds) -> np.ndarray:
    in_bounds = np.ones(codes.shape[1], bool)
    for column, modulus, code_range in bounds:
        digits = codes[column]
        if modulus:
            # NumPy's floor division is many times faster than its modulo.
            digits = digits - digits // modulus * modulus
        # Codes are unsigned, so values below the range wrap around and fail the upper bound check.
        in_bounds &= (digits - code_range.start if code_range.start else digits) < len(
            code_range
        )
    return in_bounds


def _lookup_steps(bits: Iterable[np.ndarray], steps: Sequence[float]) -> np.ndarray:
    """Look up the leaf value in `steps` for each row or cell, given its membership bit in each batch of boxes."""
    updates = np.float32(0)
    for batch_bits, batch in zip(bits, itertools.batched(steps, BOXES_PER_MASK)):
        padded = np.zeros(BOXES_PER_MASK + 1, np.float32)
        padded[: len(batch)] = batch
        updates = updates + padded.take(np.bitwise_count(batch_bits - 1), mode="wrap")
    return updates


def corrected(
    codes: Cells | np.ndarray,
    residuals: np.ndarray,
    large_leaves: Sequence[Bounds],
    masks: list[np.ndarray],
    steps: Sequence[float],
) -> np.ndarray:
    """Return the residuals after adding each leaf's value in `steps` to the predictions of its rows.

    `masks` and `steps` cover all leaves, with `large_leaves` first.
    """
    if isinstance(codes, tuple):
        groups, cell_sizes = codes
        return residuals - _lookup_steps(
            (box_bits(groups, mask) for mask in masks), steps
        ).repeat(cell_sizes)
    leaf_ids = np.zeros(len(residuals), np.min_scalar_type(len(steps)))
    for leaf_id, bounds in enumerate(large_leaves, start=1):
        leaf_ids += _within_bounds(codes, bounds).view(np.uint8) * leaf_ids.dtype.type(
            leaf_id
        )
    updates = np.float32([0, *steps]).take(leaf_ids, mode="wrap")
    unmatched_rows = np.flatnonzero(leaf_ids == 0)
    unmatched_codes = codes.take(unmatched_rows, axis=1, mode="wrap")
    updates[unmatched_rows] = _lookup_steps(
        (_box_bits(unmatched_codes, mask) for mask in masks), steps
    )
    return residuals - updates


def sample_of(block: Block) -> Sample:
    """Return the current tree's sample of a block."""
    _, codes, residuals, sample_masks = block
    if isinstance(codes, tuple):
        groups, cell_sizes = codes
        return groups, *cell_totals(
            cell_sizes, residuals, np.unpackbits(sample_masks[0], count=len(residuals))
        )
    return codes, residuals, sample_masks[0]


def root_totals(samples: Iterable[Sample], shape: tuple[int, int]) -> np.ndarray:
    """Compute the root node's histograms of sampled row counts and residual sums, indexed by (column, code)."""
    histograms = np.zeros((2, *shape))
    for codes, residuals, sampled in samples:
        if isinstance(codes, tuple):
            add_by_code(histograms[0], codes, sampled)
            add_by_code(histograms[1], codes, residuals)
            continue
        weights = np.unpackbits(sampled, count=len(residuals)).astype(float)
        weighted_residuals = residuals * weights
        for column, counts, sums in zip(codes, *histograms):
            counts += np.bincount(column, weights, len(counts))
            sums += np.bincount(column, weighted_residuals, len(sums))
    return histograms


def box_totals(
    samples: Iterable[Sample],
    masks: list[np.ndarray],
    n_boxes: int,
    others: Sequence[Bounds],
) -> np.ndarray:
    """Compute each box's histograms of sampled row counts and residual sums, indexed by (column, code).

    `others` holds the bounds of boxes disjoint from these, so their rows can skip the mask lookup.
    """
    n_columns, n_codes = masks[0].shape
    histograms = np.zeros((n_columns, n_boxes * n_codes), complex)
    for codes, residuals, sampled in samples:
        if isinstance(codes, tuple):
            for first_box, mask in zip(itertools.count(0, BOXES_PER_MASK), masks):
                add_by_box(
                    histograms[:, first_box * n_codes :],
                    codes,
                    residuals,
                    sampled,
                    mask,
                )
            continue
        is_candidate = np.unpackbits(sampled, count=len(residuals)).view(bool)
        for bounds in others:
            is_candidate &= ~_within_bounds(codes, bounds)
        candidate_rows = np.flatnonzero(is_candidate)
        codes = codes.take(candidate_rows, axis=1, mode="wrap")
        for first_box, mask in zip(itertools.count(0, BOXES_PER_MASK), masks):
            bits = _box_bits(codes, mask)
            rows = np.flatnonzero(bits != 0)
            box_indices = np.bitwise_count(bits.take(rows) - 1) if n_boxes > 1 else 0
            offsets = (box_indices + np.intp(first_box)) * n_codes
            # The imaginary part counts rows, so a single addition updates both the residual sum and the count.
            increments = residuals.take(
                candidate_rows.take(rows, mode="wrap"), mode="wrap"
            ) + np.complex128(1j)
            for column, sums in zip(codes, histograms):
                np.add.at(sums, offsets + column.take(rows, mode="clip"), increments)
    by_box = histograms.reshape(n_columns, n_boxes, n_codes).swapaxes(0, 1)
    return np.stack([by_box.imag, by_box.real], axis=1)
