"""What-if analysis with the demand model: scenario scoring and per-route rainfall sensitivity."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from routebeat.analytics.routes import (
    ROUTE_NAME_KEY,
    resolve_route_names,
    compute_typical_supply,
    with_typical_supply,
)
from routebeat.demand.features import weather_features
from routebeat.demand.registry import SavedModel
from routebeat.functions import finite, literal
from routebeat.models import Warehouse
from routebeat.models.supply import ROUTE_KEY
from routebeat.operators.joins import lookup_join
from routebeat.session import get_shuffle_partitions

RAIN_STEPS_MM = tuple(range(0, 61, 5))


@dataclass(frozen=True)
class Day:
    """Conditions held constant along a rainfall sensitivity curve: ISO weekday, month and mean temperature."""

    weekday: int
    month: int
    temperature: float

    def __post_init__(self) -> None:
        if (
            self.weekday not in range(1, 8)
            or self.month not in range(1, 13)
            or not math.isfinite(self.temperature)
        ):
            raise ValueError(
                f"{self} needs a weekday from 1 to 7, a month from 1 to 12 and a finite temperature"
            )


def build_route_lookup(warehouse: Warehouse) -> DataFrame:
    """Build the lookup table that maps each route name to its route key and typical supply."""
    return with_typical_supply(
        resolve_route_names(warehouse.dim_route), warehouse.mart_supply_route
    )


def _day_features(weekday: str, month: str) -> list[str]:
    return [
        f"{weekday} AS iso_dia_semana",
        f"{month} AS mes",
        f"if({weekday} >= 6, 1, 0) AS fim_de_semana",
    ]


def build_request_features(requests_df: DataFrame, routes_df: DataFrame) -> DataFrame:
    """Build the features for each request. Names with no match in `routes_df` get a null route and zero supply."""
    return lookup_join(requests_df, routes_df, ROUTE_NAME_KEY, "left").selectExpr(
        "scenario_id",
        *ROUTE_KEY,
        "coalesce(oferta_tipica, 0D) AS n_viagens",
        *_day_features("iso_dia_semana", "mes"),
        *weather_features(finite("precipitacao"), finite("temperatura")),
    )


def with_demand(features_df: DataFrame, model: SavedModel | None) -> DataFrame:
    """Add the prediction as `demanda`, or null if the route is null. Without a model, any other row raises an error."""
    if model is None:
        scored_df = features_df.selectExpr(
            "*", "double(raise_error('No demand model could be trained')) AS prediction"
        )
    else:
        scored_df = model.predict(features_df)
    return scored_df.selectExpr(
        *features_df.columns, "if(route_id IS NULL, NULL, prediction) AS demanda"
    )


def predict_requests(
    requests_df: DataFrame, routes_df: DataFrame, model: SavedModel | None
) -> DataFrame:
    """Predict demand for each request."""
    return with_demand(build_request_features(requests_df, routes_df), model).select(
        "scenario_id", *ROUTE_KEY, "n_viagens", "demanda"
    )


def _predict_rain_steps(
    features_df: DataFrame, model: SavedModel | None, rain_steps: Sequence[int]
) -> DataFrame:
    """Explode rows of non-rain features into one row per `precipitacao` step and predict `demanda` for each."""
    # The input is small but scoring dominates the cost, so repartition to use all cores.
    exploded_df = features_df.repartition(
        get_shuffle_partitions(features_df.sparkSession)
    ).selectExpr("*", f"explode({literal(rain_steps)}) AS precipitacao")
    weather_exprs = weather_features("precipitacao", "temperatura_media_c")
    return with_demand(
        exploded_df.selectExpr("* EXCEPT (temperatura_media_c)", *weather_exprs), model
    )


def predict_route_rain_curves(
    route_mart_df: DataFrame,
    model: SavedModel | None,
    day: Day,
    rain_steps: Sequence[int] = RAIN_STEPS_MM,
) -> DataFrame:
    """Predict demand per route and daily rainfall step, with other features fixed. Return no rows without a model."""
    routes_df = compute_typical_supply(route_mart_df).filter(
        "route_id IS NOT NULL" if model else "false"
    )
    features_df = routes_df.selectExpr(
        *ROUTE_KEY,
        "oferta_tipica AS n_viagens",
        *_day_features(literal(day.weekday), literal(day.month)),
        f"{float(day.temperature)}D AS temperatura_media_c",
    )
    return _predict_rain_steps(features_df, model, rain_steps).select(
        *ROUTE_KEY, "precipitacao", "n_viagens", "demanda"
    )


def predict_request_rain_curves(
    requests_df: DataFrame,
    routes_df: DataFrame,
    model: SavedModel | None,
    rain_steps: Sequence[int] = RAIN_STEPS_MM,
) -> DataFrame:
    """Predict demand for each request with a known route, overriding its rainfall with each of `rain_steps`."""
    features_df = (
        build_request_features(requests_df, routes_df)
        .filter("route_id IS NOT NULL")
        .drop("precipitacao_total_mm", "choveu")
    )
    return _predict_rain_steps(features_df, model, rain_steps).select(
        "scenario_id",
        "precipitacao",
        *ROUTE_KEY,
        "n_viagens",
        "iso_dia_semana",
        "mes",
        "temperatura_media_c",
        "demanda",
    )
