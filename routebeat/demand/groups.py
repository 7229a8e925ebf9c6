"""Run-length encode sorted rows into cells (identical codes) and groups (cells differing only in the first column).

On a given day, all routes at a weather station share calendar and weather features and differ only in supply. No split
can separate a cell's rows, so a tree needs only their aggregates. Residuals and sampling are still tracked per row.
"""

from __future__ import annotations

import numpy as np

# Below this average group size, the overhead of grouping outweighs the savings.
MIN_GROUP_ROWS = 4

# First-column code per cell, remaining codes per group (one array row per column), and cell count per group.
type Groups = tuple[np.ndarray, np.ndarray, np.ndarray]
# Groups, and the row count per cell.
type Cells = tuple[Groups, np.ndarray]


def _find_run_starts(length: int, *columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run: 0, and every index where any column changes value."""
    is_run_start = np.zeros(length, bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def _run_length_encode(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the codes with consecutive duplicates removed, and the length of each run."""
    run_starts = _find_run_starts(codes.shape[1], *codes)
    run_lengths = np.diff(run_starts, append=codes.shape[1])
    return codes.take(run_starts, axis=1), run_lengths.astype(
        np.min_scalar_type(run_lengths.max())
    )


def grouped(codes: np.ndarray) -> Cells | np.ndarray:
    """Compress sorted codes into cells, or return an uncompressed copy if the average group is too small."""
    cell_codes, cell_sizes = _run_length_encode(codes)
    group_codes, group_sizes = _run_length_encode(cell_codes[1:])
    if len(group_sizes) * MIN_GROUP_ROWS > codes.shape[1]:
        return codes.copy()
    return (cell_codes[0].copy(), group_codes, group_sizes), cell_sizes


def cell_totals(
    cell_sizes: np.ndarray, residuals: np.ndarray, is_sampled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the residual sum and count of the sampled rows in each cell."""
    last_indices = cell_sizes.cumsum(dtype=np.intp) - 1
    sampled_residuals = (residuals * is_sampled).astype(float)
    running_sums = sampled_residuals.cumsum(out=sampled_residuals).take(
        last_indices, mode="clip"
    )
    # The running count may overflow, but each difference fits the dtype because it is at most the cell size.
    running_counts = is_sampled.cumsum(dtype=cell_sizes.dtype).take(
        last_indices, mode="clip"
    )
    return np.diff(running_sums, prepend=0.0), np.diff(
        running_counts, prepend=running_counts.dtype.type(0)
    )


def box_bits(groups: Groups, mask: np.ndarray) -> np.ndarray:
    """Return the bit flag of the box containing each cell, or 0 if there is none."""
    first_codes, group_codes, group_sizes = groups
    group_bits = np.full(len(group_sizes), np.bitwise_or.reduce(mask[0]))
    for column, lookup_table in zip(group_codes, mask[1:]):
        group_bits &= lookup_table.take(column, mode="clip")
    cell_bits = group_bits.repeat(group_sizes)
    if mask[0].min() < mask[0].max():
        cell_bits &= mask[0].take(first_codes, mode="clip")
    return cell_bits


def add_by_code(totals: np.ndarray, groups: Groups, weights: np.ndarray) -> None:
    """Accumulate per-cell weights into `totals` in place, by column and code."""
    first_codes, group_codes, group_sizes = groups
    weights = weights.astype(float, copy=False)
    totals[0] += np.bincount(first_codes, weights, totals.shape[1])
    group_weights = np.add.reduceat(
        weights, group_sizes.cumsum(dtype=np.intp) - group_sizes
    )
    for column, column_totals in zip(group_codes, totals[1:]):
        column_totals += np.bincount(column, group_weights, len(column_totals))


def add_by_box(
    totals: np.ndarray,
    groups: Groups,
    residuals: np.ndarray,
    counts: np.ndarray,
    mask: np.ndarray,
) -> None:
    """Accumulate per-cell residuals (real part) and counts (imaginary part) into `totals` by column, box and code."""
    first_codes, group_codes, sizes = groups
    cell_bits = box_bits(groups, mask)
    cell_ids = np.flatnonzero(cell_bits != 0)
    if not len(cell_ids):
        return
    box_ids = np.bitwise_count(cell_bits.take(cell_ids, mode="clip") - 1)
    offsets = box_ids * np.intp(mask.shape[1])
    weights = np.empty(len(cell_ids), complex)
    weights.real, weights.imag = residuals.take(cell_ids, mode="clip"), counts.take(
        cell_ids, mode="clip"
    )
    np.add.at(totals[0], offsets + first_codes.take(cell_ids, mode="clip"), weights)

    group_ids = (
        np.arange(len(sizes), dtype=np.min_scalar_type(len(sizes)))
        .repeat(sizes)
        .take(cell_ids, mode="clip")
    )
    run_starts = _find_run_starts(len(cell_ids), group_ids, box_ids)
    offsets = offsets.take(run_starts)
    weights = np.add.reduceat(weights, run_starts)
    for column, column_totals in zip(
        group_codes.take(group_ids.take(run_starts), axis=1), totals[1:]
    ):
        np.add.at(column_totals, offsets + column, weights)
