"""Baselines for the gradient-boosted model: per-route mean and least-squares linear regression."""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import DataFrame

from routebeat.demand.features import FEATURES, TARGET
from routebeat.demand.scores import ERROR_METRICS
from routebeat.functions import named
from routebeat.operators.joins import lookup_join
from routebeat.workspace import materialize

# Wrapping the join key in a struct makes it null-safe, so a null route id is treated like any other route.
ROUTE_KEY = "struct(route_id)"


def fit_route_means(train: DataFrame) -> DataFrame:
    """Fit the route-mean baseline by materializing each route's label sum and row count."""
    totals = train.groupBy("feed_id", "route_id").agg(
        *named(label_sum=f"sum({TARGET})", n_rows="count(*)")
    )
    return materialize(totals)


def predict_route_means(route_totals: DataFrame, df: DataFrame) -> DataFrame:
    """Add the route's training mean as `prediction`. Unseen routes get the overall mean, flagged by `used_fallback`."""
    overall_mean = route_totals.selectExpr("sum(label_sum) / sum(n_rows)").scalar()
    lookup = route_totals.selectExpr(
        "feed_id", f"{ROUTE_KEY} AS route", "label_sum / n_rows AS route_mean"
    )
    prediction_cols = named(
        prediction="coalesce(route_mean, overall_mean)",
        used_fallback="route_mean IS NULL",
    )
    return (
        lookup_join(
            df.selectExpr("*", f"{ROUTE_KEY} AS route"),
            lookup,
            ["feed_id", "route"],
            "left",
        )
        .withColumn("overall_mean", overall_mean)
        .select(*df.columns, *prediction_cols)
    )


def evaluate_by_feed(predictions: DataFrame) -> DataFrame:
    """Compute the route-mean baseline's error metrics per feed, plus an overall row with a null feed_id."""
    by_feed = predictions.filter("prediction IS NOT NULL").rollup("feed_id")
    return by_feed.agg(
        *named(
            n_valid="count(*)", n_fallback="count_if(used_fallback)", **ERROR_METRICS
        )
    )


def fit_linear_regression(train: DataFrame) -> str | None:
    """Fit a least-squares regression and return it as a SQL expression over the features, or None if `train` is empty.

    A single aggregation computes the sums of products, from which the normal equations are solved on the driver.
    Constant features are dropped, and collinear features share their weight.
    """
    terms = ("1", *FEATURES, TARGET)
    pairs = list(itertools.combinations_with_replacement(range(len(terms)), 2))
    sum_exprs = ", ".join(f"sum(double({terms[i]}) * {terms[j]})" for i, j in pairs)
    variance_checks = ", ".join(
        f"min({feature}) < max({feature})" for feature in FEATURES
    )
    moments = train.agg(
        *named(sums=f"array({sum_exprs})", varies=f"array({variance_checks})")
    ).first()
    if moments.sums[0] is None:
        return None

    mean_products = np.empty((len(terms), len(terms)))
    for (i, j), total in zip(pairs, moments.sums):
        mean_products[i, j] = mean_products[j, i] = total / moments.sums[0]
    means = mean_products[0, 1:]
    covariance = mean_products[1:, 1:] - np.outer(means, means)
    non_constant = np.flatnonzero(moments.varies)
    coefs = np.linalg.lstsq(
        covariance[np.ix_(non_constant, non_constant)], covariance[non_constant, -1]
    )[0]
    intercept = means[-1] - coefs @ means[non_constant]
    return " + ".join(
        [
            f"{intercept}D",
            *(
                f"{coef}D * {FEATURES[index]}"
                for index, coef in zip(non_constant, coefs)
            ),
        ]
    )


def evaluate_linear_baseline(dataset: DataFrame) -> DataFrame:
    """Fit a linear regression on the `train` split and evaluate each split. Return no rows if `train` is empty."""
    prediction_sql = fit_linear_regression(dataset.filter("dataset_split = 'train'"))
    predictions = dataset.selectExpr(
        "*", f"double({prediction_sql or 'NULL'}) AS prediction"
    )
    metrics = named(
        n_rows="count(prediction)", **ERROR_METRICS, mean_prediction="avg(prediction)"
    )
    return predictions.groupBy("dataset_split").agg(*metrics).filter("n_rows > 0")
