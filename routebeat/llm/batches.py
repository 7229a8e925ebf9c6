"""Helpers for splitting Arrow arrays into bounded chunks and viewing them as NumPy arrays inside Spark tasks."""

from __future__ import annotations

import itertools
import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

CHUNK_SIZE = 1 << 22


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a binary array's data buffer, and the value offsets into it."""
    _, offsets, data = values.cast(pa.binary()).buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the slices of `data` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def iter_chunks(values: pa.Array, chunk_size: int = CHUNK_SIZE) -> Iterator[slice]:
    """Yield roughly equal slices of about `chunk_size` bytes or list elements, without splitting any value."""
    offsets = (
        values.offsets.to_numpy()
        if pa.types.is_list(values.type)
        else get_binary_buffers(values)[1]
    )
    total = int(offsets[-1] - offsets[0])
    balanced_size = total // max(1, round(total / chunk_size)) + 1
    starts = np.flatnonzero(
        np.diff((offsets[:-1] - offsets[0]) // balanced_size, prepend=-1)
    )
    return itertools.starmap(slice, itertools.pairwise([*starts.tolist(), len(values)]))


def batch_by_size[T](
    items: Iterable[T], size_fn: Callable[[T], int], target_size: int
) -> Iterator[list[T]]:
    """Batch consecutive items, yielding each batch as soon as it reaches `target_size`."""
    batch, total = [], 0
    for item in items:
        batch.append(item)
        total += size_fn(item)
        if total >= target_size:
            yield batch
            batch, total = [], 0
    if batch:
        yield batch


def broadcast_with_code[T](spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast an object from this package without requiring the package to be installed on executors.

    Each Python worker reuses its copy across tasks, along with anything the object has cached.
    """

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def map_chunks(
    func: Callable[[pa.Array], pa.Array], input_expr: str, return_type: str
) -> Column:
    """Apply `func` to `input_expr` as an Arrow UDF, one chunk at a time to bound memory use.

    The UDF is marked non-deterministic only to stop Spark from evaluating it twice when its result is filtered.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            yield from (func(values[chunk]) for chunk in iter_chunks(values))

    return F.arrow_udf(process_batches, return_type).asNondeterministic()(
        F.expr(input_expr)
    )
