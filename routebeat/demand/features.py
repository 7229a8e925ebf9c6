"""Training dataset for the demand model, with one row per route and day.

Timetables describe scheduled service, not ridership. The label is therefore synthetic, derived from supply, weather
and seeded noise, and every saved model records this in its metadata.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from routebeat.functions import is_weekend, literal, named
from routebeat.models import Warehouse
from routebeat.models.calendars import runs_to_days
from routebeat.models.dimensions import day_attributes
from routebeat.models.supply import ROUTE_KEY
from routebeat.operators.joins import lookup_join
from routebeat.period import Period
from routebeat.workspace import materialize

# Feature columns, in the order the model expects, and the label column.
FEATURES = (
    "n_viagens",
    "iso_dia_semana",
    "mes",
    "fim_de_semana",
    "precipitacao_total_mm",
    "temperatura_media_c",
    "choveu",
)
TARGET = "demanda_estimada_sim"

SEED = 42
CUT_DATE = date(2026, 3, 1)

# Imputed value for missing temperatures, and the synthetic label's weather multiplier and relative noise.
DEFAULT_TEMPERATURE = 20.0
WEATHER_FACTOR = "(1 + 0.25D * choveu + 0.003D * precipitacao_total_mm - 0.004D * (temperatura_media_c - 20))"
NOISE_STDDEV = 0.05


def weather_features(precipitation: str, temperature: str) -> list[str]:
    """Return SQL expressions for the three weather features. Nulls default to no rain and `DEFAULT_TEMPERATURE`."""
    return [
        f"coalesce(double({precipitation}), 0D) AS precipitacao_total_mm",
        f"coalesce(double({temperature}), {DEFAULT_TEMPERATURE}D) AS temperatura_media_c",
        f"if({precipitation} > 0, 1, 0) AS choveu",
    ]


def _week_no(window: Period) -> str:
    return f"int(datediff(data, {literal(window.start)}) div 7)"


def _weather_by_weekday(
    weather_df: DataFrame, feeds_df: DataFrame, window: Period
) -> DataFrame:
    """Collect station weather per feed and weekday into a `weeks` array, indexed by week of the window."""
    entries_expr = f"collect_list(struct({_week_no(window)}, struct(precipitacao_total_mm, temperatura_media_c)))"
    station_weather_df = (
        weather_df.filter(window.holds())
        .groupBy("estacao", *named(day_no="weekday(data)"))
        .agg(*named(known=f"map_from_entries({entries_expr})"))
        .selectExpr(
            "* EXCEPT (known)",
            f"transform(sequence(0, {window.n_days // 7}), week -> known[week]) AS weeks",
        )
    )
    return lookup_join(feeds_df, station_weather_df, ["estacao"]).select(
        "feed_id", "day_no", "weeks"
    )


def build_route_day_features(warehouse: Warehouse) -> DataFrame:
    """Build the features for each fact row, using only data from that row's date.

    Weather is joined to the runs before they are exploded by date, which avoids shuffling the fact rows.
    """
    weather_df = _weather_by_weekday(
        warehouse.dim_weather, warehouse.feeds, warehouse.window
    )
    runs_df = warehouse.runs.selectExpr("*", "weekday(first_date) AS day_no")
    daily_df = runs_to_days(
        lookup_join(
            runs_df, weather_df, ["feed_id", "day_no"], "left", spread_by="route_id"
        )
    )
    return daily_df.selectExpr(
        "*", f"get(weeks, {_week_no(warehouse.window)}) AS weather"
    ).selectExpr(
        *ROUTE_KEY,
        "data",
        "n_viagens",
        *day_attributes("iso_dia_semana", "mes"),
        f"int({is_weekend('data')}) AS fim_de_semana",
        *weather_features(
            "weather.precipitacao_total_mm", "weather.temperatura_media_c"
        ),
    )


def with_label(features_df: DataFrame, seed: int = SEED) -> DataFrame:
    """Add the synthetic label. Noise is hashed from the row key, so it is stable across partitionings and retries."""

    def uniform_expr(salt: int) -> str:
        key = f"concat(feed_id, '|', coalesce(route_id, ''), '|', string(data), '|{seed}|{salt}')"
        return f"((bigint(conv(left(md5({key}), 8), 16, 10)) + 1) / {2**32}D)"

    noise = f"{NOISE_STDDEV}D * sqrt(-2 * ln({uniform_expr(1)})) * cos(2 * pi() * {uniform_expr(2)})"
    demand = f"greatest(0D, n_viagens * {WEATHER_FACTOR} * (1 + {noise}))"
    return features_df.selectExpr("*", f"rint({demand} * 10) / 10 AS {TARGET}")


def with_split(labelled_df: DataFrame, cut_date: date = CUT_DATE) -> DataFrame:
    """Add `dataset_split`: `train` before `cut_date` and `valid` otherwise, so future data can't leak into training."""
    return labelled_df.selectExpr(
        "*", f"if(data < {literal(cut_date)}, 'train', 'valid') AS dataset_split"
    )


def split(
    labelled_df: DataFrame, cut_date: date = CUT_DATE
) -> tuple[DataFrame, DataFrame]:
    """Split into a training set (before `cut_date`) and a validation set (on or after it)."""
    return labelled_df.filter(f"data < {literal(cut_date)}"), labelled_df.filter(
        f"data >= {literal(cut_date)}"
    )


def build_labelled_days(warehouse: Warehouse, seed: int = SEED) -> DataFrame:
    """Build the features and label for each fact row."""
    return with_label(build_route_day_features(warehouse), seed)


def materialize_labelled_days(warehouse: Warehouse, seed: int = SEED) -> DataFrame:
    """Materialize the result of `build_labelled_days` for reuse across training and evaluation passes."""
    return materialize(build_labelled_days(warehouse, seed))
