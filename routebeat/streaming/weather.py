"""Daily weather aggregates from a stream of readings.

Late readings are always accepted, so there are no watermarks. State is still bounded: readings are limited
to the date window, and each station-day holds only a few counters regardless of its number of readings.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from routebeat.functions import literal, named
from routebeat.models import Warehouse
from routebeat.models.dimensions import (
    STATION_DAY_KEY,
    aggregate_daily_weather,
    with_rain_flag,
)
from routebeat.models.marts import with_station
from routebeat.operators.joins import lookup_join
from routebeat.plans.readings import (
    HAS_KEY,
    READING_SCHEMA,
    READINGS_TABLE,
    deduplicate_readings,
)
from routebeat.sinks.loads import FIRST_LOAD, IncrementalTables
from routebeat.sinks.tables import (
    MONTH_COLUMN,
    repartition_by_month,
    date_pruning_predicate,
)
from routebeat.streaming.runner import (
    append_writer,
    run_available_now,
    foreach_batch_writer,
    upsert_writer,
)
from routebeat.workspace import materialize

DAYS_TABLE = "weather_days"
DAY_SCHEMA = (
    "estacao string, data date, precipitacao_total_mm double, temperatura_media_c double, temperatura_min_c double, "
    "temperatura_max_c double, horas_observadas bigint, choveu boolean"
)
CLOSED_DAYS_TABLE = "closed_weather_days"
CLOSED_DAY_SCHEMA = (
    "estacao string, data date, n_on_time bigint, n_late bigint, precipitacao_total_mm double, "
    "temperatura_media_c double, late_rain_mm double"
)
SUPPLY_TABLE = "supply_weather"
SUPPLY_SCHEMA = (
    "feed_id bigint, data date, estacao string, total_viagens bigint, n_readings bigint, "
    f"precipitacao_total_mm double, temperatura_media_c double, choveu boolean, {MONTH_COLUMN} date"
)
SUPPLY_COLUMNS = ("feed_id", "data", "estacao", "total_viagens")
RUN_HOUR_UTC = 4


def upsert_daily_weather(readings: DataFrame, output_dir: str) -> DataFrame:
    """Upsert daily weather per station, with corrections replacing earlier readings; return the stored aggregates.

    Each batch recomputes only the affected station-days, from their stored readings and the incoming ones.
    """
    schemas = {READINGS_TABLE: READING_SCHEMA, DAYS_TABLE: DAY_SCHEMA}
    store = IncrementalTables(
        readings.sparkSession, output_dir, schemas, STATION_DAY_KEY, DAYS_TABLE
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        hourly_df = materialize(deduplicate_readings(batch_df))
        if store.live_loads():
            min_date, max_date = hourly_df.selectExpr("min(data)", "max(data)").first()
            existing_df = store.read(READINGS_TABLE).filter(
                f"data BETWEEN {literal(min_date)} AND {literal(max_date)}"
            )
            hourly_df = materialize(
                deduplicate_readings(
                    hourly_df.unionByName(
                        existing_df.join(hourly_df, list(STATION_DAY_KEY), "left_semi")
                    )
                )
            )
        store.load(
            {
                READINGS_TABLE: hourly_df,
                DAYS_TABLE: with_rain_flag(aggregate_daily_weather(hourly_df)),
            },
            batch_id,
        )

    run_available_now(
        output_dir, readings=foreach_batch_writer(readings.filter(HAS_KEY), merge_batch)
    )
    return store.read(DAYS_TABLE)


def close_days(
    readings: DataFrame, output_dir: str, cutoff_hour: int = RUN_HOUR_UTC
) -> DataFrame:
    """Aggregate each station-day as of the next morning's cutoff, and count late readings separately.

    Lateness is based on each reading's `received_at`. Late readings are also appended to `late_readings`.
    """
    store = IncrementalTables(
        readings.sparkSession,
        output_dir,
        {CLOSED_DAYS_TABLE: CLOSED_DAY_SCHEMA},
        STATION_DAY_KEY,
        CLOSED_DAYS_TABLE,
    )
    cutoff_expr = (
        f"cast(date_add(data, 1) AS timestamp_ntz) + INTERVAL {cutoff_hour} HOURS"
    )
    flagged_df = readings.selectExpr("*", f"received_at >= {cutoff_expr} AS is_late")
    daily_df = flagged_df.groupBy(*STATION_DAY_KEY).agg(
        *named(
            n_on_time="count_if(NOT is_late)",
            n_late="count_if(is_late)",
            precipitacao_total_mm="sum(if(is_late, NULL, precipitacao_mm))",
            temperatura_media_c="avg(if(is_late, NULL, temperatura_c))",
            late_rain_mm="sum(if(is_late, precipitacao_mm, NULL))",
        )
    )
    late_df = flagged_df.filter("is_late").drop("is_late")
    run_available_now(
        output_dir,
        days=upsert_writer(daily_df, store),
        late=append_writer(late_df, output_dir, "late_readings"),
    )
    return store.read(CLOSED_DAYS_TABLE)


def supply_store(spark: SparkSession, output_dir: str) -> IncrementalTables:
    """Return the store of daily supply and weather per feed, partitioned by month."""
    key_columns = ["feed_id", "data", MONTH_COLUMN]
    return IncrementalTables(
        spark,
        output_dir,
        {SUPPLY_TABLE: SUPPLY_SCHEMA},
        key_columns,
        SUPPLY_TABLE,
        {SUPPLY_TABLE: [MONTH_COLUMN]},
    )


def affected_supply(store: IncrementalTables, changed: DataFrame) -> DataFrame:
    """Return the supply rows of the `changed` station-days with updated weather, reading only their month partitions."""
    supply_df = store.read(
        SUPPLY_TABLE, FIRST_LOAD, where=date_pruning_predicate(changed)
    ).select(*SUPPLY_COLUMNS)
    return repartition_by_month(
        with_rain_flag(
            lookup_join(supply_df, changed, STATION_DAY_KEY, spread_by="feed_id")
        )
    )


def upsert_supply_weather(
    readings: DataFrame, warehouse: Warehouse, output_dir: str
) -> DataFrame:
    """Upsert the latest weather into each feed's daily supply rows; return the stored table.

    Supply is computed on the first run only. Each batch rewrites the rows of the affected station-days.
    """
    store = supply_store(readings.sparkSession, output_dir)
    if not store.live_loads():
        weather_defaults = named(
            n_readings="0L",
            precipitacao_total_mm="double(NULL)",
            temperatura_media_c="double(NULL)",
        )
        supply_df = with_station(warehouse.network_days, warehouse.feeds).select(
            *SUPPLY_COLUMNS, *weather_defaults
        )
        store.load({SUPPLY_TABLE: repartition_by_month(with_rain_flag(supply_df))})
    daily_df = readings.groupBy(*STATION_DAY_KEY).agg(
        *named(
            n_readings="count(*)",
            precipitacao_total_mm="sum(precipitacao_mm)",
            temperatura_media_c="avg(temperatura_c)",
        )
    )
    run_available_now(
        output_dir,
        readings=upsert_writer(
            daily_df, store, partial(affected_supply, store), FIRST_LOAD + 1
        ),
    )
    return store.read(SUPPLY_TABLE).drop("estacao", MONTH_COLUMN)
