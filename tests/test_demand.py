"""Tests for demand model labels, holdout accuracy, run tracking and predictions."""

import statistics
import time
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor

from routebeat.demand import baselines, boosting, features, queries, registry, training
from routebeat.demand.boosting import DEFAULT_TREES, TreeSettings
from routebeat.demand.features import CUT_DATE, FEATURES, TARGET
from routebeat.models import Warehouse
from routebeat.sinks import versions
from routebeat.sources.schemas import TABLE_SCHEMAS
from tests.support.tables import (
    assert_rows,
    configured,
    read_rows,
    collect_dicts,
    run_reference_sql,
    write_inputs,
)


def compute_mae_rmse(predictions, labels):
    errors = np.subtract(predictions, labels)
    return float(np.abs(errors).mean()), float(np.sqrt((errors**2).mean()))


def noiseless_demand(row):
    temp_delta = row["temperatura_media_c"] - 20
    return row["n_viagens"] * (
        1
        + 0.25 * row["choveu"]
        + 0.003 * row["precipitacao_total_mm"]
        - 0.004 * temp_delta
    )


@pytest.fixture(scope="module")
def dataset(sample_dir):
    return run_reference_sql("demand_dataset", sample_dir)


@pytest.fixture(scope="module")
def labelled(spark, sample_dir):
    return features.build_labelled_days(
        Warehouse.from_folder(spark, sample_dir)
    ).checkpoint()


def test_default_hyperparameters():
    assert DEFAULT_TREES == TreeSettings(
        n_trees=200, max_depth=6, learning_rate=0.1, subsample=0.9, seed=42
    )


def test_label_noise_depends_on_seed_not_partitioning(labelled):
    unlabelled_df = labelled.drop(TARGET).repartition(5)
    assert features.with_label(unlabelled_df).exceptAll(labelled).isEmpty()
    assert (
        features.with_label(unlabelled_df, seed=7).exceptAll(labelled).count()
        > labelled.count() / 2
    )


def test_fit_receives_all_training_rows_unchanged(labelled, dataset, monkeypatch):
    fit_inputs = []

    def spy_fit(estimator, train_df, original_fit=GBTRegressor.fit):
        fit_inputs.append(train_df)
        return original_fit(estimator, train_df)

    monkeypatch.setattr(GBTRegressor, "fit", spy_fit)
    boosting.fit_trees(features.split(labelled)[0], TreeSettings(n_trees=1))
    expected = [
        (*map(row.get, FEATURES), row[TARGET])
        for row in dataset
        if row["dataset_split"] == "train"
    ]
    feature_cols = [vector_to_array("features")[i] for i in range(len(FEATURES))]
    assert_rows(
        fit_inputs[0].select(*feature_cols, "label"),
        [tuple(map(float, row)) for row in expected],
    )


def test_training_partitions_scale_with_row_count(labelled, monkeypatch):
    partition_counts = []
    monkeypatch.setattr(
        GBTRegressor,
        "fit",
        lambda estimator, df: partition_counts.append(df.rdd.getNumPartitions()),
    )
    monkeypatch.setattr(boosting, "ROWS_PER_PARTITION", 10)
    for n_rows in (30, 125):
        boosting.fit_trees(labelled.limit(n_rows))
    assert partition_counts == [8, 13]


def test_boosted_model_beats_baseline_on_validation_set(trained, sample_dir, dataset):
    baseline, boosted = trained.comparison
    overall = next(
        row
        for row in run_reference_sql("baseline_errors", sample_dir)
        if row["feed_id"] is None
    )
    splits = Counter(row["dataset_split"] for row in dataset)
    assert (baseline.mae, baseline.rmse) == pytest.approx(
        (overall["mae"], overall["rmse"])
    )
    assert {(run.n_train, run.n_valid) for run in trained.comparison} == {
        (splits["train"], splits["valid"])
    }
    assert 0 < boosted.mae < boosted.rmse < baseline.rmse / 2
    assert boosted.is_best and not baseline.is_best


def test_reloaded_model_reproduces_validation_metrics(spark, trained, sample_dir):
    rows = collect_dicts(
        queries.boosted_predictions(spark, sample_dir, model_dir=trained.folder)
    )
    boosted = trained.comparison[1]
    assert len(rows) == boosted.n_valid
    assert compute_mae_rmse(
        [row["prediction"] for row in rows], [row[TARGET] for row in rows]
    ) == pytest.approx(boosted[3:5])


def test_model_and_runs_are_recorded(spark, trained):
    metadata = registry.load_model(spark, trained.folder).metadata
    assert (metadata["feature_columns"], metadata["target"]) == (list(FEATURES), TARGET)
    assert (
        metadata["target_is_simulated"],
        metadata["seed"],
        metadata["cut_date"],
    ) == (True, 42, CUT_DATE)
    runs = {
        run.model: run for run in registry.read_runs(spark, trained.folder).collect()
    }
    assert {name: run.rmse for name, run in runs.items()} == {
        run.model: run.rmse for run in trained.comparison
    }
    assert runs["boosted"].parameters["n_trees"] == trained.settings.n_trees
    assert set(runs["boosted"].importances) == set(FEATURES)


def test_partially_saved_model_is_not_loaded(spark, tmp_path):
    (tmp_path / "models" / versions.new_version_id() / "pipeline").mkdir(parents=True)
    with pytest.raises(registry.ModelNotFound, match="train one"):
        registry.load_model(spark, str(tmp_path))


def test_supply_is_the_most_important_feature(spark, trained, sample_dir):
    rows = queries.feature_importances(
        spark, sample_dir, model_dir=trained.folder
    ).collect()
    assert [(row.feature_no, row.feature) for row in rows] == list(
        enumerate(FEATURES, start=1)
    )
    assert sum(row.importance for row in rows) == pytest.approx(1)
    assert max(rows, key=lambda row: row.importance).feature == "n_viagens"


def test_scenario_predictions_are_close_to_noiseless_demand(spark, trained, sample_dir):
    scenarios = {
        row["scenario_id"]: row
        for row in run_reference_sql("scenario_features", sample_dir)
    }
    predictions = queries.score_demand_scenarios(
        spark, sample_dir, model_dir=trained.folder
    ).collect()
    assert sorted(row.scenario_id for row in predictions) == sorted(scenarios)
    assert all(
        (row.demanda is None) == (row.route_id is None) and row.target_is_simulated
        for row in predictions
    )
    busy = [row for row in predictions if row.n_viagens >= 20]
    assert (
        statistics.median(
            abs(row.demanda / noiseless_demand(scenarios[row.scenario_id]) - 1)
            for row in busy
        )
        < 0.15
    )


def test_rain_increases_predicted_demand(spark, trained, sample_dir):
    curves = queries.rain_sensitivity(
        spark, sample_dir, model_dir=trained.folder
    ).toPandas()
    n_routes = sum(
        row["route_id"] is not None
        for row in run_reference_sql("mart_supply_route", sample_dir)
    )
    assert curves.groupby("precipitacao").size().to_dict() == dict.fromkeys(
        range(0, 61, 5), n_routes
    )
    totals = curves.groupby("precipitacao").demanda.sum()
    assert 1.1 < totals[10] / totals[0] < 1.5


def test_rain_sensitivity_accepts_weekday_month_and_temperature(
    spark, trained, sample_dir
):
    curves = queries.scenario_rain_curves(
        spark, sample_dir, model_dir=trained.folder
    ).collect()
    scenario = next(
        row
        for row in curves
        if row.iso_dia_semana == 7 and row.mes != 6 and row.n_viagens > 20
    )
    day_params = {
        "weekday": 7,
        "month": scenario.mes,
        "temperature": scenario.temperatura_media_c,
    }
    result_df = queries.rain_sensitivity(
        spark, sample_dir, model_dir=trained.folder, **day_params
    )
    route_df = result_df.where(
        (result_df.feed_id == scenario.feed_id)
        & (result_df.route_id == scenario.route_id)
    )
    assert_rows(
        route_df,
        [row.asDict() for row in curves if row.scenario_id == scenario.scenario_id],
    )
    with pytest.raises(ValueError, match="weekday from 1 to 7"):
        queries.rain_sensitivity(spark, sample_dir, weekday=0)


def test_scenario_rain_curves_match_predictions_at_same_precipitation(
    spark, trained, sample_dir, tmp_path
):
    curves = queries.scenario_rain_curves(
        spark, sample_dir, model_dir=trained.folder
    ).toPandas()
    n_matched = sum(
        row["route_id"] is not None
        for row in run_reference_sql("scenario_features", sample_dir)
    )
    assert curves.groupby("precipitacao").size().to_dict() == dict.fromkeys(
        range(0, 61, 5), n_matched
    )
    totals = curves.groupby("precipitacao").demanda.sum()
    assert 1.1 < totals[10] / totals[0] < 1.5
    curve_features = curves.assign(
        precipitacao_total_mm=curves.precipitacao, choveu=curves.precipitacao > 0
    )
    busy = curve_features.query("n_viagens >= 20")
    assert (busy.demanda / noiseless_demand(busy) - 1).abs().median() < 0.15

    tables = {name: read_rows(sample_dir, name) for name in TABLE_SCHEMAS}
    tables["demand_scenarios"] = [
        {**row, "precipitacao": 35.0} for row in tables["demand_scenarios"]
    ]
    predictions_df = queries.score_demand_scenarios(
        spark, write_inputs(tmp_path, **tables), model_dir=trained.folder
    )
    points = curves.query("precipitacao == 35").to_dict("records")
    assert_rows(predictions_df.dropna().select("scenario_id", "demanda"), points)


def test_fit_is_independent_of_validation_labels_row_order_and_shuffle_partitions(
    spark, labelled
):
    def fit_and_dump_trees(df, n_partitions):
        with configured(spark, {"spark.sql.shuffle.partitions": n_partitions}):
            model = boosting.fit_trees(features.split(df)[0], TreeSettings(n_trees=2))
        return model.pipeline.stages[1].toDebugString.partition("\n")[2]

    corrupted_df = labelled.selectExpr(
        f"* EXCEPT ({TARGET})", f"if(data < '{CUT_DATE}', {TARGET}, 1e6) AS {TARGET}"
    )
    assert fit_and_dump_trees(labelled, 2) == fit_and_dump_trees(
        corrupted_df.repartition(7), 4
    )


def test_backtest_scores_only_months_with_training_and_validation_data(
    spark, sample_dir, dataset
):
    cut = date(2026, 1, 1)
    (row,) = queries.demand_backtest(
        spark, sample_dir, cut_dates=[date(2025, 6, 1), cut, date(2026, 6, 1)]
    ).collect()
    assert (row.cut_date, row.n_train) == (
        cut,
        sum(day["data"] < cut for day in dataset),
    )
    assert row.n_valid == sum(day["data"].replace(day=1) == cut for day in dataset)
    assert row.boosted_mae < row.baseline_mae <= row.baseline_rmse


def test_backtest_fits_models_sequentially(labelled, monkeypatch):
    events = []

    def fake_fit(train, settings):
        events.append("start")
        time.sleep(0.2)
        events.append("end")

    monkeypatch.setattr(boosting, "fit_trees", fake_fit)
    monkeypatch.setattr(
        training, "_score_route_means", lambda train, valid: {"n_valid": 1}
    )
    training.backtest(labelled, queries.BACKTEST_CUTS, queries.BACKTEST_TREES)
    assert events == ["start", "end"] * 3


def test_linear_baseline_matches_least_squares(spark, data_dir):
    rows = run_reference_sql("demand_dataset", data_dir)
    splits = {}
    for name in {row["dataset_split"] for row in rows}:
        matrix = np.array(
            [
                [1, *map(row.get, FEATURES), row[TARGET]]
                for row in rows
                if row["dataset_split"] == name
            ]
        )
        splits[name] = matrix[:, :-1], matrix[:, -1]
    coef = np.linalg.lstsq(*splits["train"])[0] if splits else None
    expected = [
        (name, len(y), *compute_mae_rmse(x @ coef, y), float((x @ coef).mean()))
        for name, (x, y) in splits.items()
    ]
    assert_rows(queries.linear_demand_baseline(spark, data_dir), expected)


def test_linear_baseline_handles_constant_and_collinear_features(spark):
    feature_exprs = ["id", "3", "6", "0", "id % 2 * 5D", "20.1D", "id % 2"]
    df = (
        spark.range(20)
        .selectExpr(*feature_exprs, "7 + 2D * id + id % 2", "'train'")
        .toDF(*FEATURES, TARGET, "dataset_split")
    )
    assert_rows(baselines.evaluate_linear_baseline(df), [("train", 20, 0.0, 0.0, 26.5)])
    assert_rows(
        baselines.evaluate_linear_baseline(df.where("n_viagens = 0")),
        [("train", 1, 0.0, 0.0, 7.0)],
    )


@pytest.mark.parametrize(
    "job",
    [
        queries.train_demand_model,
        queries.boosted_predictions,
        queries.feature_importances,
        queries.rain_sensitivity,
        queries.score_demand_scenarios,
    ],
)
def test_empty_training_data_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
