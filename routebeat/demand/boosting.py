"""Gradient-boosted regression trees, fitted on the full training set and served as a Spark ML pipeline."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from routebeat.demand.bins import compute_bin_edges
from routebeat.demand.features import FEATURES, SEED, TARGET
from routebeat.demand.trees import BinnedGBTRegressor
from routebeat.models.supply import ROUTE_KEY

ROW_KEY = (*ROUTE_KEY, "data")
# Each partition is sorted and binned by one task, so it must fit in memory alongside those of concurrent tasks.
ROWS_PER_PARTITION = 500_000


@dataclass(frozen=True)
class TreeSettings:
    """Ensemble hyperparameters. `subsample` is the fraction of rows sampled for each tree.

    Rows are sampled by position, so the partition count affects the model and is set here, not by the session.
    It also caps training parallelism. There are at least `n_partitions`, and at least one per `ROWS_PER_PARTITION` rows.
    """

    n_trees: int = 200
    max_depth: int = 6
    learning_rate: float = 0.1
    subsample: float = 0.9
    max_bins: int = 256
    seed: int = SEED
    n_partitions: int = 8


DEFAULT_TREES = TreeSettings()


@dataclass(frozen=True)
class FitResult:
    """A fitted pipeline (feature assembler and regressor) and its training row count."""

    pipeline: PipelineModel
    n_train: int


def _build_assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features")


def build_training_examples(train: DataFrame, n_partitions: int) -> DataFrame:
    """Return `features` and `label` for each row, deterministically partitioned and sorted by row key.

    `values` holds the features as plain struct fields. Reading only those avoids assembling a vector per row.
    """
    partitioned = train.repartition(n_partitions, *ROW_KEY).sortWithinPartitions(
        *ROW_KEY
    )
    values = f"struct({', '.join(FEATURES)}) AS values"
    return (
        _build_assembler()
        .transform(partitioned)
        .selectExpr("features", values, f"{TARGET} AS label")
    )


def fit_trees(
    train: DataFrame, settings: TreeSettings = DEFAULT_TREES
) -> FitResult | None:
    """Fit the ensemble, or return None if `train` is empty. The same data and settings produce the same model."""
    n_train = train.count()
    if not n_train:
        return None
    regressor = BinnedGBTRegressor(
        compute_bin_edges(train, FEATURES, settings.max_bins),
        maxIter=settings.n_trees,
        maxDepth=settings.max_depth,
        stepSize=settings.learning_rate,
        subsamplingRate=settings.subsample,
        seed=settings.seed,
    )
    n_partitions = max(settings.n_partitions, math.ceil(n_train / ROWS_PER_PARTITION))
    return FitResult(
        PipelineModel(
            [
                _build_assembler(),
                regressor.fit(build_training_examples(train, n_partitions)),
            ]
        ),
        n_train,
    )


def predict(pipeline: PipelineModel, df: DataFrame) -> DataFrame:
    """Add a `prediction` column. `df` must contain the feature columns, in any order."""
    return pipeline.transform(df).drop("features")


def importances(pipeline: PipelineModel) -> dict[str, float]:
    """Return each feature's importance (its share of the training error reduction), in the model's feature order."""
    assembler, model = pipeline.stages
    return dict(
        zip(assembler.getInputCols(), model.featureImportances.toArray().tolist())
    )
