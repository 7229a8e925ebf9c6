"""Tests that streaming results match batch results regardless of input order, micro-batching and restarts."""

import random
import re
import shutil

import pytest
from pyspark.errors import StreamingQueryException
from routebeat.demand.queries import score_demand_scenarios
from routebeat.sinks import files
from routebeat.sources.schemas import TABLE_SCHEMAS
from routebeat.streaming import queries, stops, weather
from tests.support.tables import (
    assert_rows,
    append_input_file,
    read_rows,
    run_reference_sql,
)


@pytest.fixture
def replay(spark, data_dir, tmp_path, monkeypatch):
    """Write a table's rows in random order to three files, running a job after the first and after the last.

    The second run fails once, after writing a micro-batch but before Spark commits it, and is then restarted.
    """

    def fail_after_marker(session, path, original_create=files.create_marker):
        original_create(session, path)
        raise InterruptedError

    def run(job, table, **options):
        rows = read_rows(data_dir, table)
        random.Random(5).shuffle(rows)
        for name in TABLE_SCHEMAS:
            append_input_file(
                tmp_path / "in",
                name,
                rows[::3] if name == table else read_rows(data_dir, name),
            )
        job_args = spark, f"{tmp_path}/in", f"{tmp_path}/out"
        job(*job_args, **options)
        append_input_file(tmp_path / "in", table, rows[1::3])
        append_input_file(tmp_path / "in", table, rows[2::3])
        with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
            patched.setattr(files, "create_marker", fail_after_marker)
            job(*job_args, files_per_batch=1, **options)
        return job(*job_args, files_per_batch=1, **options)

    return run


def test_stop_passages(replay, data_dir):
    assert_rows(
        replay(queries.stream_stop_passages, "gtfs_stop_times"),
        run_reference_sql("stream_stop_passages", data_dir),
    )


def test_micro_batch_prunes_stop_lookup_partitions_by_feed(
    spark, sample_dir, tmp_path, capsys
):
    stop_lookup = stops.get_or_create_stop_lookup(
        spark.read.parquet(f"{sample_dir}/gtfs_stops.parquet"), str(tmp_path)
    )
    stops.described(
        stop_lookup, spark.sql("SELECT 3L AS feed_id, 'S' AS stop_id")
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        re.search(r"PartitionFilters: .*feed_bucket#\d+ = 3", plan)
        and "gtfs_stops" not in plan
    )


def test_stream_scoring_matches_batch_scoring(spark, replay, data_dir, trained):
    expected = (
        score_demand_scenarios(spark, data_dir, model_dir=trained.folder)
        .drop("target_is_simulated")
        .collect()
    )
    assert_rows(
        replay(
            queries.stream_scenario_scoring,
            "demand_scenarios",
            model_dir=trained.folder,
        ),
        expected,
    )


def test_resumed_stream_reuses_saved_model(spark, sample_dir, trained, tmp_path):
    shutil.copytree(trained.folder, tmp_path / "out")
    predictions_df = queries.stream_scenario_scoring(
        spark, sample_dir, f"{tmp_path}/out"
    )
    assert predictions_df.count() == len(
        run_reference_sql("scenario_features", sample_dir)
    )
    assert len(list(tmp_path.glob("out/models/*"))) == 1
