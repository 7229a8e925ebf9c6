"""Demand model jobs that run on the input tables in a data directory.

Jobs that need the boosted model load it from `model_dir`. If `model_dir` is not set, they first train a model and
save it to `output_dir`.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from routebeat.demand import baselines, features, scenarios, training
from routebeat.demand.boosting import DEFAULT_TREES, TreeSettings
from routebeat.demand.features import CUT_DATE, TARGET, DEFAULT_TEMPERATURE
from routebeat.demand.training import load_or_train_model
from routebeat.models import Warehouse
from routebeat.models.supply import ROUTE_KEY
from routebeat.period import DEFAULT_WINDOW, Period
from routebeat.workspace import new_folder

BACKTEST_CUTS = (date(2026, 1, 1), date(2026, 3, 1), date(2026, 5, 1))
# A backtest fits one model per cutoff date, so it uses fewer trees and a higher learning rate.
BACKTEST_TREES = TreeSettings(n_trees=20, learning_rate=0.3)


def _load_cached_warehouse(
    spark: SparkSession, data_dir: str, window: Period
) -> Warehouse:
    return Warehouse.from_folder(spark, data_dir, window).keep("runs", "dim_weather")


def demand_features(
    spark: SparkSession, data_dir: str, window: Period = DEFAULT_WINDOW
) -> DataFrame:
    """Build supply, calendar and weather features per route and day, with defaults for missing weather."""
    return features.build_route_day_features(
        Warehouse.from_folder(spark, data_dir, window)
    )


def demand_dataset(
    spark: SparkSession,
    data_dir: str,
    window: Period = DEFAULT_WINDOW,
    cut_date: date = CUT_DATE,
) -> DataFrame:
    """Build the dataset of features, synthetic demand label and date-based train/validation split."""
    return features.with_split(
        features.build_labelled_days(Warehouse.from_folder(spark, data_dir, window)),
        cut_date,
    )


def baseline_predictions(
    spark: SparkSession,
    data_dir: str,
    window: Period = DEFAULT_WINDOW,
    cut_date: date = CUT_DATE,
) -> DataFrame:
    """Predict demand for each validation row as its route's mean over the training set."""
    train_df, valid_df = features.split(
        features.build_labelled_days(_load_cached_warehouse(spark, data_dir, window)),
        cut_date,
    )
    return baselines.predict_route_means(
        baselines.fit_route_means(train_df), valid_df.select(*ROUTE_KEY, "data", TARGET)
    )


def baseline_errors(
    spark: SparkSession,
    data_dir: str,
    window: Period = DEFAULT_WINDOW,
    cut_date: date = CUT_DATE,
) -> DataFrame:
    """Compute error metrics for the route-mean baseline, per feed and overall."""
    return baselines.evaluate_by_feed(
        baseline_predictions(spark, data_dir, window, cut_date)
    )


def linear_demand_baseline(
    spark: SparkSession,
    data_dir: str,
    window: Period = DEFAULT_WINDOW,
    cut_date: date = CUT_DATE,
) -> DataFrame:
    """Compute error metrics for a second baseline, a least-squares linear regression on the features."""
    labelled_df = features.build_labelled_days(
        _load_cached_warehouse(spark, data_dir, window)
    )
    return baselines.evaluate_linear_baseline(
        features.with_split(labelled_df, cut_date)
    )


def train_demand_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: Period = DEFAULT_WINDOW,
    cut_date: date = CUT_DATE,
    settings: TreeSettings = DEFAULT_TREES,
) -> DataFrame:
    """Train the baseline and boosted models, log both runs, save the boosted model and return their comparison."""
    labelled_df = features.materialize_labelled_days(
        Warehouse.from_folder(spark, data_dir, window), settings.seed
    )
    _, comparison_df = training.train_and_compare(
        labelled_df, output_dir or new_folder(spark, "model"), settings, cut_date
    )
    return comparison_df


def demand_backtest(
    spark: SparkSession,
    data_dir: str,
    window: Period = DEFAULT_WINDOW,
    cut_dates: Sequence[date] = BACKTEST_CUTS,
    settings: TreeSettings = BACKTEST_TREES,
) -> DataFrame:
    """Compare the baseline and boosted models by month in a walk-forward backtest, training only on earlier days."""
    labelled_df = features.materialize_labelled_days(
        Warehouse.from_folder(spark, data_dir, window), settings.seed
    )
    return training.backtest(labelled_df, cut_dates, settings)


def boosted_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: Period = DEFAULT_WINDOW,
    model_dir: str | None = None,
    settings: TreeSettings = DEFAULT_TREES,
) -> DataFrame:
    """Predict demand with the saved and reloaded boosted model for every day on or after its training cutoff."""
    warehouse = _load_cached_warehouse(spark, data_dir, window)
    model = load_or_train_model(warehouse, model_dir, output_dir, settings)
    if model is None:
        predictions_df = (
            features.build_labelled_days(warehouse)
            .limit(0)
            .selectExpr("*", "double(NULL) AS prediction")
        )
    else:
        _, valid_df = features.split(
            features.build_labelled_days(warehouse, model.metadata["seed"]),
            model.metadata["cut_date"],
        )
        predictions_df = model.predict(valid_df)
    return predictions_df.select(*ROUTE_KEY, "data", TARGET, "prediction")


def feature_importances(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: Period = DEFAULT_WINDOW,
    model_dir: str | None = None,
    settings: TreeSettings = DEFAULT_TREES,
) -> DataFrame:
    """Return the boosted model's feature importances, which are also recorded in the run log."""
    warehouse = Warehouse.from_folder(spark, data_dir, window)
    return training.build_importance_table(
        spark, load_or_train_model(warehouse, model_dir, output_dir, settings)
    )


def scenario_features(
    spark: SparkSession, data_dir: str, window: Period = DEFAULT_WINDOW
) -> DataFrame:
    """Build model features for each what-if request, using the requested route's typical supply."""
    warehouse = Warehouse.from_folder(spark, data_dir, window)
    requests_df = warehouse.raw("demand_scenarios").dropDuplicates(["scenario_id"])
    return scenarios.build_request_features(
        requests_df, scenarios.build_route_lookup(warehouse)
    )


def score_demand_scenarios(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: Period = DEFAULT_WINDOW,
    model_dir: str | None = None,
    settings: TreeSettings = DEFAULT_TREES,
) -> DataFrame:
    """Deduplicate and score the what-if requests, flagging whether the model's target is simulated."""
    warehouse = _load_cached_warehouse(spark, data_dir, window)
    model = load_or_train_model(warehouse, model_dir, output_dir, settings)
    requests_df = warehouse.raw("demand_scenarios").dropDuplicates(["scenario_id"])
    is_simulated = model is None or model.metadata["target_is_simulated"]
    predictions_df = scenarios.predict_requests(
        requests_df, scenarios.build_route_lookup(warehouse), model
    )
    return predictions_df.selectExpr("*", f"{is_simulated} AS target_is_simulated")


def rain_sensitivity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: Period = DEFAULT_WINDOW,
    model_dir: str | None = None,
    settings: TreeSettings = DEFAULT_TREES,
    weekday: int = 1,
    month: int = 6,
    temperature: float = DEFAULT_TEMPERATURE,
) -> DataFrame:
    """Predict each route's demand for 0 to 60 mm of daily rainfall, by default on a mild Monday in June."""
    day = scenarios.Day(weekday, month, temperature)
    warehouse = _load_cached_warehouse(spark, data_dir, window)
    model = load_or_train_model(warehouse, model_dir, output_dir, settings)
    return scenarios.predict_route_rain_curves(warehouse.mart_supply_route, model, day)


def scenario_rain_curves(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: Period = DEFAULT_WINDOW,
    model_dir: str | None = None,
    settings: TreeSettings = DEFAULT_TREES,
) -> DataFrame:
    """Predict demand for 0 to 60 mm of rainfall, using each what-if request's route, weekday, month and temperature."""
    warehouse = _load_cached_warehouse(spark, data_dir, window)
    requests_df = warehouse.raw("demand_scenarios").dropDuplicates(["scenario_id"])
    model = load_or_train_model(warehouse, model_dir, output_dir, settings)
    return scenarios.predict_request_rain_curves(
        requests_df, scenarios.build_route_lookup(warehouse), model
    )
