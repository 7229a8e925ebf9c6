"""Model registry that stores saved models and the training run log in one directory.

    <folder>/models/<run_id>/pipeline    Spark ML pipeline
    <folder>/models/<run_id>/metadata    single JSON record
    <folder>/models/<run_id>/_published  empty commit marker, written last
    <folder>/model_runs.parquet          one row per run and model

Each run writes under a new run ID, so an interrupted run never corrupts the current model.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from routebeat.demand import boosting
from routebeat.sinks import versions
from routebeat.sinks.tables import append_rows, table_path
from routebeat.sources.tables import local_table

ARTIFACT_VERSION = "1.0"
METADATA_SCHEMA = (
    "run_id string, version string, model_type string, trained_on date, feature_columns array<string>, "
    "target string, target_is_simulated boolean, seed bigint, cut_date date, n_train bigint, n_valid bigint, "
    "mae double, rmse double"
)
RUN_LOG = "model_runs"
RUN_SCHEMA = (
    "run_id string, model string, seed bigint, cut_date date, n_train bigint, n_valid bigint, mae double, "
    "rmse double, parameters map<string, double>, importances map<string, double>"
)


class ModelNotFound(FileNotFoundError):
    """Raised when a directory contains no published demand model."""


@dataclass(frozen=True)
class SavedModel:
    """A fitted pipeline and its metadata, loaded from `path`."""

    path: str
    pipeline: PipelineModel
    metadata: dict[str, Any]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a `prediction` column, using the feature order saved with the model."""
        return boosting.predict(self.pipeline, df)


def _model_path(registry_dir: str, run_id: str) -> str:
    return f"{registry_dir}/models/{run_id}"


def _read_metadata(spark: SparkSession, path: str) -> dict[str, Any]:
    return spark.read.schema(METADATA_SCHEMA).json(f"{path}/metadata").first().asDict()


def save_pipeline(
    pipeline: PipelineModel, registry_dir: str, run_id: str
) -> PipelineModel:
    """Save and reload a pipeline, so that evaluation uses the same artifact that will be served."""
    path = f"{_model_path(registry_dir, run_id)}/pipeline"
    pipeline.save(path)
    return PipelineModel.load(path)


def publish_model(
    spark: SparkSession,
    pipeline: PipelineModel,
    registry_dir: str,
    metadata: dict[str, Any],
) -> SavedModel:
    """Write a saved pipeline's metadata and publish it as the registry's current model."""
    path = _model_path(registry_dir, metadata["run_id"])
    local_table(spark, METADATA_SCHEMA, [metadata]).write.json(f"{path}/metadata")
    versions.publish(spark, path)
    return SavedModel(path, pipeline, _read_metadata(spark, path))


def _current_path(spark: SparkSession, registry_dir: str) -> str | None:
    return versions.get_latest_version_path(spark, f"{registry_dir}/models")


def has_model(spark: SparkSession, registry_dir: str) -> bool:
    """Return whether the registry contains a published model."""
    return _current_path(spark, registry_dir) is not None


def load_model(spark: SparkSession, registry_dir: str) -> SavedModel:
    """Load the latest published model."""
    path = _current_path(spark, registry_dir)
    if path is None:
        raise ModelNotFound(
            f"There is no saved demand model in {registry_dir}; train one into that folder first"
        )
    return SavedModel(
        path, PipelineModel.load(f"{path}/pipeline"), _read_metadata(spark, path)
    )


def log_run(spark: SparkSession, registry_dir: str, record: Mapping[str, Any]) -> None:
    """Append one model's record to the run log."""
    append_rows(local_table(spark, RUN_SCHEMA, [record]), registry_dir, RUN_LOG)


def read_runs(spark: SparkSession, registry_dir: str) -> DataFrame:
    """Read the run log."""
    return spark.read.schema(RUN_SCHEMA).parquet(table_path(registry_dir, RUN_LOG))
