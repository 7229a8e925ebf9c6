"""A weather table with one reading per station and hour, with corrections applied as upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routebeat.functions import named
from routebeat.models.dimensions import STATION_DAY_KEY
from routebeat.operators.unions import union_all
from routebeat.sinks.loads import IncrementalTables
from routebeat.sinks.tables import (
    MONTH_COLUMN,
    repartition_by_month,
    date_pruning_predicate,
)
from routebeat.workspace import materialize

READINGS_TABLE = "weather_readings"
READING_SCHEMA = (
    "estacao string, data date, hora_utc string, received_at timestamp_ntz, "
    "precipitacao_mm double, temperatura_c double"
)
READING_KEY = ("estacao", "data", "hora_utc")
HAS_KEY = "(hora_utc IS NOT NULL AND estacao != '')"
# Precedence within a key: latest received, then highest precipitation, then highest temperature. Nulls rank lowest.
READING_STRUCT = "struct(received_at, precipitacao_mm, temperatura_c)"
# Maximum number of station-days that is still small enough for Spark to broadcast.
FEW_STATION_DAYS = 100_000


def reading_store(spark: SparkSession, folder: str) -> IncrementalTables:
    """Return the store of current readings, partitioned by month. Loads upsert individual hourly readings."""
    schemas = {READINGS_TABLE: f"{READING_SCHEMA}, {MONTH_COLUMN} date"}
    return IncrementalTables(
        spark,
        folder,
        schemas,
        (*READING_KEY, MONTH_COLUMN),
        READINGS_TABLE,
        {READINGS_TABLE: [MONTH_COLUMN]},
    )


def deduplicate_readings(readings_df: DataFrame) -> DataFrame:
    """Return the latest reading for each key, breaking ties deterministically regardless of input order."""
    latest_df = readings_df.groupBy(*READING_KEY).agg(
        *named(winner=f"max({READING_STRUCT})")
    )
    return latest_df.select(*READING_KEY, "winner.*")


def find_readings_to_upsert(
    store: IncrementalTables, source_df: DataFrame
) -> DataFrame:
    """Return the source readings that are new or supersede a stored one, scanning only their months and dates.

    For a small batch, a semi join also filters the stored readings to the batch's station-days. Large batches
    skip this, as it would add a shuffle on top of the one needed for the comparison.
    """
    station_days_df = materialize(source_df.select(*STATION_DAY_KEY).distinct())
    target_df = store.read(
        READINGS_TABLE, where=date_pruning_predicate(station_days_df)
    )
    if station_days_df.count() <= FEW_STATION_DAYS:
        target_df = target_df.join(station_days_df, list(STATION_DAY_KEY), "left_semi")
    joined_df = source_df.join(
        target_df.selectExpr(*READING_KEY, f"{READING_STRUCT} AS stored"),
        list(READING_KEY),
        "left",
    )
    return joined_df.filter(f"stored IS NULL OR {READING_STRUCT} > stored").drop(
        "stored"
    )


def upsert(store: IncrementalTables, source_df: DataFrame) -> None:
    """Upsert new and superseding readings. Idempotent: no load is added if nothing changes."""
    # Deduplication already partitions the readings by key, so the comparison doesn't shuffle them again.
    deduplicated_df = deduplicate_readings(source_df)
    changes_df = materialize(
        find_readings_to_upsert(store, deduplicated_df)
        if store.live_loads()
        else deduplicated_df
    )
    if not changes_df.isEmpty():
        store.load({READINGS_TABLE: repartition_by_month(changes_df)})


def upsert_report(
    stored_df: DataFrame, previous_df: DataFrame, source_df: DataFrame
) -> DataFrame:
    """Return each stored reading with its version count and change type from merging `source_df` into `previous_df`."""
    dfs = [
        previous_df.selectExpr(*READING_KEY, f"{READING_STRUCT} AS before"),
        source_df.select(*READING_KEY),
    ]
    versions_df = (
        union_all(dfs)
        .groupBy(*READING_KEY)
        .agg(*named(before="max(before)", n_candidates="count(*)"))
    )
    is_unchanged = "before.precipitacao_mm <=> precipitacao_mm AND before.temperatura_c <=> temperatura_c"
    # Stored readings are unique per key, so they need neither an aggregation nor `received_at`.
    return stored_df.join(versions_df, list(READING_KEY), "full").selectExpr(
        *READING_KEY,
        "precipitacao_mm",
        "temperatura_c",
        "coalesce(n_candidates, 0) AS n_versions",
        f"""CASE
            WHEN n_candidates IS NULL THEN 'kept'
            WHEN before IS NULL THEN 'inserted'
            WHEN {is_unchanged} THEN 'kept'
            ELSE 'updated'
        END AS change_type""",
    )
