"""Train models on the days before a cutoff date, evaluate them on the remaining days and log the runs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from routebeat.demand import baselines, boosting, registry
from routebeat.demand.boosting import DEFAULT_TREES, TreeSettings
from routebeat.demand.features import (
    CUT_DATE,
    FEATURES,
    TARGET,
    split,
    materialize_labelled_days,
)
from routebeat.demand.registry import SavedModel
from routebeat.demand.scores import ERROR_METRICS
from routebeat.functions import literal, named
from routebeat.models import Warehouse
from routebeat.sinks import versions
from routebeat.sources.tables import local_table
from routebeat.workspace import new_folder

COMPARISON_SCHEMA = "model string, n_train bigint, n_valid bigint, mae double, rmse double, is_best boolean"
IMPORTANCE_SCHEMA = "feature string, feature_no int, importance double"
BACKTEST_SCHEMA = (
    "cut_date date, n_train bigint, n_valid bigint, baseline_mae double, baseline_rmse double, "
    "boosted_mae double, boosted_rmse double"
)


def _score(predictions_df: DataFrame) -> dict:
    return (
        predictions_df.agg(*named(n_valid="count(*)", **ERROR_METRICS)).first().asDict()
    )


def _score_route_means(train_df: DataFrame, valid_df: DataFrame) -> dict:
    return _score(
        baselines.predict_route_means(baselines.fit_route_means(train_df), valid_df)
    )


def train_boosted(
    labelled_df: DataFrame,
    folder: str,
    settings: TreeSettings = DEFAULT_TREES,
    cut_date: date = CUT_DATE,
) -> SavedModel | None:
    """Fit, save, reload, evaluate, log and publish the boosted model. Return None if the training set is empty."""
    spark = labelled_df.sparkSession
    train_df, valid_df = split(labelled_df, cut_date)
    fit_result = boosting.fit_trees(train_df, settings)
    if fit_result is None:
        return None
    run_id = versions.new_version_id()
    pipeline = registry.save_pipeline(fit_result.pipeline, folder, run_id)
    metrics = _score(boosting.predict(pipeline, valid_df))
    run = {
        "run_id": run_id,
        "seed": settings.seed,
        "cut_date": cut_date,
        "n_train": fit_result.n_train,
        **metrics,
    }
    run_details = {
        "parameters": asdict(settings),
        "importances": boosting.importances(pipeline),
    }
    registry.log_run(spark, folder, {**run, "model": "boosted", **run_details})
    model_metadata = {
        "version": registry.ARTIFACT_VERSION,
        "model_type": "gradient_boosted_trees",
        "trained_on": datetime.now(UTC).date(),
        "feature_columns": list(FEATURES),
        "target": TARGET,
        "target_is_simulated": True,
    }
    return registry.publish_model(spark, pipeline, folder, {**run, **model_metadata})


def load_or_train_model(
    warehouse: Warehouse,
    model_dir: str | None,
    output_dir: str | None,
    settings: TreeSettings,
) -> SavedModel | None:
    """Load the model from `model_dir` if set, else train and save to `output_dir` (None without training data)."""
    spark = warehouse.feeds.sparkSession
    if model_dir:
        return registry.load_model(spark, model_dir)
    labelled_df = materialize_labelled_days(warehouse, settings.seed)
    return train_boosted(
        labelled_df, output_dir or new_folder(spark, "model"), settings
    )


def train_and_compare(
    labelled_df: DataFrame,
    folder: str,
    settings: TreeSettings = DEFAULT_TREES,
    cut_date: date = CUT_DATE,
) -> tuple[SavedModel | None, DataFrame]:
    """Train and log both models. Return the saved boosted model and one row of metrics per model.

    The model with the lower RMSE is marked best, with ties going to the boosted model. The comparison is
    empty if either the training or the validation set is empty.
    """
    spark = labelled_df.sparkSession
    model = train_boosted(labelled_df, folder, settings, cut_date)
    if model is None or not model.metadata["n_valid"]:
        return model, local_table(spark, COMPARISON_SCHEMA)
    boosted_run = {**model.metadata, "model": "boosted"}
    baseline_run = {
        **boosted_run,
        "model": "baseline",
        **_score_route_means(*split(labelled_df, cut_date)),
    }
    registry.log_run(spark, folder, baseline_run)
    best_run = min(boosted_run, baseline_run, key=lambda run: run["rmse"])
    rows = [{**run, "is_best": run is best_run} for run in (baseline_run, boosted_run)]
    return model, local_table(spark, COMPARISON_SCHEMA, rows)


def build_importance_table(spark: SparkSession, model: SavedModel | None) -> DataFrame:
    """Return each feature's 1-based position and importance, or an empty DataFrame if there is no model."""
    importances = boosting.importances(model.pipeline) if model else {}
    rows = [
        {"feature": feature, "feature_no": position, "importance": importance}
        for position, (feature, importance) in enumerate(importances.items(), start=1)
    ]
    return local_table(spark, IMPORTANCE_SCHEMA, rows)


def backtest(
    labelled_df: DataFrame, cut_dates: Sequence[date], settings: TreeSettings
) -> DataFrame:
    """For each cutoff date, train both models on earlier days and evaluate them on the rest of that month.

    Folds run sequentially because each fit caches all its rows, so concurrent fits would evict each other's data.
    """
    spark = labelled_df.sparkSession

    def evaluate_fold(cut_date: date) -> dict | None:
        train_df, holdout_df = split(labelled_df, cut_date)
        valid_df = holdout_df.filter(f"data <= last_day({literal(cut_date)})")
        baseline_score = _score_route_means(train_df, valid_df)
        fit_result = (
            boosting.fit_trees(train_df, settings)
            if baseline_score["n_valid"]
            else None
        )
        if fit_result is None:
            return None
        scores = {
            "baseline": baseline_score,
            "boosted": _score(boosting.predict(fit_result.pipeline, valid_df)),
        }
        metrics = {
            f"{model}_{metric}": score[metric]
            for model, score in scores.items()
            for metric in ERROR_METRICS
        }
        return {
            "cut_date": cut_date,
            "n_train": fit_result.n_train,
            "n_valid": baseline_score["n_valid"],
            **metrics,
        }

    return local_table(
        spark, BACKTEST_SCHEMA, [row for row in map(evaluate_fold, cut_dates) if row]
    )
