"""Atomic publishing of versioned, multi-file outputs.

Each version is written to a new subdirectory and becomes visible once its marker file exists. A failed job
therefore never corrupts the current version, and readers keep the version they started with.
"""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from routebeat.sinks import files

PUBLISHED_MARKER = "_published"


def new_version_id() -> str:
    """Generate a unique version ID that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, path: str) -> None:
    """Mark the fully written version at `path` as published."""
    files.create_marker(spark, f"{path}/{PUBLISHED_MARKER}")


def get_latest_version_path(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest published version in `folder`, or None if there isn't one."""
    paths = (f"{folder}/{name}" for name in reversed(files.list_names(spark, folder)))
    return next(
        (path for path in paths if files.exists(spark, f"{path}/{PUBLISHED_MARKER}")),
        None,
    )


def obsolete_paths(spark: SparkSession, folder: str) -> list[str]:
    """List the paths of versions older than the current one, published or not, for a retention job to delete."""
    current_path = get_latest_version_path(spark, folder) or ""
    return [
        path
        for name in files.list_names(spark, folder)
        if (path := f"{folder}/{name}") < current_path
    ]
