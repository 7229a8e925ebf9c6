"""Helpers for building stream writers and running them with the available-now trigger."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from routebeat.sinks.loads import FIRST_LOAD, IncrementalTables
from routebeat.sinks.tables import table_path
from routebeat.workspace import new_folder, scratch


def run_available_now(output_dir: str, **writers: DataStreamWriter) -> None:
    """Process all input that has arrived since the last run, then stop.

    Each named stream checkpoints its offsets and state in `output_dir`, so the next call resumes where this one
    ended or failed. The streams run concurrently, and if one fails the others are stopped.
    """
    active_queries = []
    try:
        for name, writer in writers.items():
            checkpointed_writer = writer.option(
                "checkpointLocation", f"{output_dir}/_streams/{name}"
            )
            active_queries.append(
                checkpointed_writer.trigger(availableNow=True).start()
            )
        for query in active_queries:
            query.awaitTermination()
    finally:
        for query in active_queries:
            query.stop()


def append_writer(df: DataFrame, output_dir: str, table_name: str) -> DataStreamWriter:
    """Return a writer that appends each row to a Parquet table exactly once."""
    return df.writeStream.format("parquet").option(
        "path", table_path(output_dir, table_name)
    )


def foreach_batch_writer(
    df: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that calls `process_batch` with each micro-batch and its id, then deletes its intermediate results."""

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch(df.sparkSession):
            process_batch(batch_df, batch_id)

    return df.writeStream.foreachBatch(run_batch)


def upsert_writer(
    aggregated_df: DataFrame,
    store: IncrementalTables,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    first_load_id: int = FIRST_LOAD,
) -> DataStreamWriter:
    """Return a writer that upserts the updated groups of a streaming aggregation.

    `transform` maps the updated groups to rows of the store's table. The groups are staged to Parquet first:
    this commits the state of every batch, including replayed ones, and lets downstream joins use adaptive
    query execution, which Spark disables inside a stateful stream.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        staging_path = new_folder(store.spark, "batch")
        batch_df.write.parquet(staging_path)
        updates_df = transform(
            store.spark.read.schema(batch_df.schema).parquet(staging_path)
        )
        store.load({store.index: updates_df}, first_load_id + batch_id)

    return foreach_batch_writer(aggregated_df, upsert_batch).outputMode("update")
