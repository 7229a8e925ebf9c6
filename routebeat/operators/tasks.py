"""Helpers for running Python code in Spark tasks and running independent Spark actions concurrently."""

from __future__ import annotations

import gc
import itertools
import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import routebeat

MAX_CONCURRENT_ACTIONS = 8
# Well above the number of objects a task leaves behind, but below what importing a library such as numpy creates.
GC_FREEZE_THRESHOLD = 10_000

# Pickle task functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(routebeat)


def expand_rows(
    df: DataFrame,
    input_columns: list[str],
    expand_fn: Callable[..., Iterable[tuple]],
    schema: str,
    batch_rows: int = 1024,
) -> DataFrame:
    """Flat-map each row, replacing `input_columns` with the tuples that `expand_fn` yields for their values.

    The other columns are copied to each output row. Output is streamed in Arrow batches of `batch_rows` rows,
    so the full expansion of a row never has to fit in memory.
    """
    passthrough_fields = [
        field for field in df.schema if field.name not in input_columns
    ]
    passthrough_columns = [field.name for field in passthrough_fields]
    added_schema = StructType.fromDDL(schema)
    added_arrow_fields = list(to_arrow_schema(added_schema))

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = (
                (row_index, *result)
                for row_index in range(batch.num_rows)
                for result in expand_fn(
                    *(batch[name][row_index].as_py() for name in input_columns)
                )
            )
            for chunk in itertools.batched(results, batch_rows):
                row_indices, *columns = zip(*chunk)
                output = batch.select(passthrough_columns).take(pa.array(row_indices))
                for field, values in zip(added_arrow_fields, columns):
                    output = output.append_column(field, pa.array(values, field.type))
                yield output

    return df.mapInArrow(
        expand_batches, StructType([*passthrough_fields, *added_schema])
    )


def task_count(spark: SparkSession, n_items: int, max_items_per_task: int) -> int:
    """Return the smallest task count that loads all cores evenly, for iterative jobs where task overhead matters."""
    cores = spark.sparkContext.defaultParallelism
    return max(
        1, min(n_items, cores * math.ceil(n_items / (cores * max_items_per_task)))
    )


def freeze_worker_gc() -> None:
    """Exclude loaded libraries from garbage collection. Intended for tasks that run many times.

    Spark's Python workers run garbage collection after every task, and scanning all pandas and Arrow objects
    takes longer than a short task itself. Objects created after the freeze are collected as usual.
    """
    if len(gc.get_objects()) > GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()


def map_concurrently[T, R](
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run a Spark action for each item concurrently, so small jobs can use the cores that large ones leave idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent actions concurrently and return their results in input order."""
    return map_concurrently(spark, lambda action: action(), actions)
