"""Tests for incrementally loaded tables and the shared checkpoint directory for intermediate results."""

import random
import re
import shutil
from types import SimpleNamespace

import pytest

from routebeat import workspace
from routebeat.operators.tasks import run_concurrently
from routebeat.sinks import files
from routebeat.sinks.tables import write_table
from routebeat.sources.tables import local_table

SCHEMAS = {"keys": "key int", "items": "key int, item int"}


def build_load_tables(spark, items_by_key):
    items = [
        {"key": key, "item": item}
        for key, items in items_by_key.items()
        for item in items
    ]
    keys = [{"key": key} for key in items_by_key]
    return {
        "keys": local_table(spark, SCHEMAS["keys"], keys),
        "items": local_table(spark, SCHEMAS["items"], items),
    }


def test_scratch_context_deletes_only_its_own_files_on_exit(spark):
    retained_df = workspace.materialize(spark.range(3))
    with workspace.scratch(spark):
        (scratch_paths,) = run_concurrently(
            spark, lambda: workspace.materialize(spark.range(3)).inputFiles()
        )
        assert all(files.exists(spark, path) for path in scratch_paths)
    assert (
        not any(files.exists(spark, path) for path in scratch_paths)
        and retained_df.count() == 3
    )


def test_write_table_requires_output_dir(spark):
    with pytest.raises(ValueError, match="needs a folder"):
        write_table(spark.range(1), "", "numbers")


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = workspace.materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "spark://localhost:7077"])
def test_cluster_requires_checkpoint_dir(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(fake_spark)
