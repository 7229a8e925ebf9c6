"""Cluster routes into service classes by daily departures, headway and weekend service ratio."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routebeat.functions import named
from routebeat.models.supply import ROUTE_KEY
from routebeat.workspace import checkpoint, materialize

PROFILE_FEATURES = {
    "log_supply": "ln(media_viagens_dia)",
    "log_headway": "ln(headway_med_min)",
    "weekend_ratio": "coalesce(media_viagens_fim_semana, 0D) / media_viagens_dia",
}
MAX_FIT_ATTEMPTS = 10


def _fit_kmeans(points: DataFrame, n_classes: int, seed: int) -> KMeansModel:
    """Fit k-means, retrying with random initialization and a new seed if any cluster is empty."""
    kmeans = KMeans(k=n_classes, maxIter=50, tol=0.01, weightCol="count")
    for attempt in range(MAX_FIT_ATTEMPTS):
        model = (
            kmeans.setInitMode("random" if attempt else "k-means||")
            .setSeed(seed + attempt)
            .fit(points)
        )
        if len(model.clusterCenters()) == n_classes and all(model.summary.clusterSizes):
            break
    return model


def cluster_routes_by_service(
    route_mart: DataFrame, n_classes: int = 5, seed: int = 42
) -> DataFrame:
    """Return each active route's features and `class_no`, from k-means on features scaled to unit variance.

    Routes with identical features are fitted as one weighted point.
    """
    active_routes = route_mart.filter(
        "route_id IS NOT NULL AND media_viagens_dia > 0 AND headway_med_min > 0"
    )
    profiles = materialize(active_routes.select(*ROUTE_KEY, *named(**PROFILE_FEATURES)))
    scale_exprs = {
        name: f"if(min({name}) < max({name}), try_divide(1, stddev_pop({name})), NULL)"
        for name in PROFILE_FEATURES
    }
    scale_factors = profiles.agg(*named(**scale_exprs)).first()
    scaled_features = array_to_vector(
        F.array(
            *(F.col(name) * (scale_factors[name] or 0.0) for name in PROFILE_FEATURES)
        )
    ).alias("features")
    points = checkpoint(
        profiles.groupBy(*PROFILE_FEATURES)
        .count()
        .sortWithinPartitions(*PROFILE_FEATURES)
        .select(scaled_features, "count")
    )
    n_points = points.count()
    if n_points < 2:
        return profiles.selectExpr("*", "0 AS class_no")
    model = _fit_kmeans(points, min(n_classes, n_points), seed).setPredictionCol(
        "class_no"
    )
    return model.transform(profiles.select("*", scaled_features)).drop("features")
