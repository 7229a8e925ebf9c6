"""Shared storage for intermediate results, which must survive the loss of an executor."""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from routebeat.session import is_local
from routebeat.sinks import files
from routebeat.sinks.tables import write_table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a local session may leave it unset; it then uses the machine's folder for temporary files.
    """
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


@functools.cache
def _get_application_folder(spark: SparkSession, shared: str) -> str:
    return files.create_temporary_folder(spark, shared)


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory, valid until the enclosing `scratch` block or the application ends."""
    return f"{_scratch_folder.get() or _get_application_folder(spark, shared_folder(spark))}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit, so that storage stays bounded for work that repeats indefinitely."""
    with files.passing_folder(spark, shared_folder(spark)) as scratch_dir:
        token = _scratch_folder.set(scratch_dir)
        try:
            yield
        finally:
            _scratch_folder.reset(token)


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Compute `df` once by writing it to a table in the shared directory.

    Besides truncating the lineage, this gives downstream steps column pruning and accurate size statistics.
    """
    return write_table(df, new_folder(df.sparkSession, "step"), "rows", partition_by)


def prepare_checkpoints(spark: SparkSession) -> None:
    """Set a checkpoint directory under the shared directory, unless the session already has one."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(
            f"{_get_application_folder(spark, shared_folder(spark))}/checkpoints"
        )


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df` in the shared directory, preserving its partitions and the row order within each."""
    prepare_checkpoints(df.sparkSession)
    return df.checkpoint()
