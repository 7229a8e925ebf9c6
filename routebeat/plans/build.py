"""The warehouse build: validate every feed, then publish the star schema and marts for the feeds that pass."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from routebeat.functions import named
from routebeat.models.warehouse import (
    BUILDS,
    FEED_TABLES,
    SHARED_TABLES,
    STAGING_MODELS,
    Warehouse,
)
from routebeat.operators.tasks import map_concurrently, run_concurrently
from routebeat.operators.unions import union_all
from routebeat.quality.gate import run_quality_gate
from routebeat.quality.metric import verify_supply_metric
from routebeat.sinks import versions
from routebeat.sinks.tables import write_monthly_table, write_table

ROW_COUNT_COLUMNS = dict(
    zip(
        FEED_TABLES,
        ("n_stops", "n_routes", "n_fact_rows", "n_daily_rows", "n_route_rows"),
    )
)
# Used by `summarize_warehouse`. Maps each table name to (model, origin expression to group by, measure to sum).
TABLE_SUMMARY_SPECS = {
    "dim_stop": ("dim_stop", "feed_id", "NULL"),
    "dim_route": ("dim_route", "feed_id", "NULL"),
    "fct_route_day": ("fct_route_day", "feed_id", "n_viagens"),
    "mart_supply_daily": ("mart_supply_daily", "feed_id", "total_viagens"),
    "mart_supply_route": ("mart_supply_route", "feed_id", "total_viagens_periodo"),
    "dim_weather": ("dim_weather", "estacao", "horas_observadas"),
    "dim_time": ("dim_time", "''", "n_feeds"),
    "population": ("dim_population", "''", "populacao"),
}


@dataclass(frozen=True)
class Build:
    """Build output: per-feed gate results (n_failures, published), the published feeds' models and stored tables."""

    verdicts: DataFrame
    published: Warehouse
    tables: dict[str, DataFrame]

    def summary(self) -> DataFrame:
        """Return each feed's gate result, plus its row count per table and total departures (0 for rejected feeds)."""
        measures = {
            table: [f"1 AS {count_column}"]
            for table, count_column in ROW_COUNT_COLUMNS.items()
        }
        measures["fct_route_day"].append("n_viagens")
        measure_dfs = (
            self.tables[name].selectExpr("feed_id", *columns)
            for name, columns in measures.items()
        )
        grouped_by_feed = union_all([self.verdicts, *measure_dfs]).groupBy("feed_id")
        return grouped_by_feed.agg(
            *named(
                n_failures="max(n_failures)",
                published="max(published)",
                **{
                    count_column: f"count({count_column})"
                    for count_column in ROW_COUNT_COLUMNS.values()
                },
                total_viagens="coalesce(sum(n_viagens), 0)",
            )
        )


def build(warehouse: Warehouse, folder: str) -> Build:
    """Publish a new warehouse version in `folder`. Its `dq_findings` table records why any feed was rejected.

    Readers see the previous version until every table of the new one is written. Supply is computed once and
    reused by the checks, the fact table and both marts.
    """
    spark = warehouse.feeds.sparkSession
    path = f"{folder}/{BUILDS}/{versions.new_version_id()}"
    # Open every raw table first so that a missing one fails the build before anything is written.
    map_concurrently(spark, lambda model: getattr(warehouse, model), STAGING_MODELS)
    run_concurrently(
        spark,
        lambda: verify_supply_metric(spark),
        warehouse.keep_detailed_runs,
        lambda: warehouse.keep("dim_weather"),
    )
    feed_status_df = run_quality_gate(warehouse, path).verdicts
    validated_warehouse = warehouse.restricted_to(feed_status_df.filter("published"))

    def write_model(name: str) -> DataFrame:
        if name == "fct_route_day":
            return write_monthly_table(validated_warehouse.monthly_fact, path, name)
        return write_table(getattr(validated_warehouse, name), path, name)

    table_names = (*FEED_TABLES, *SHARED_TABLES)
    tables = dict(zip(table_names, map_concurrently(spark, write_model, table_names)))
    versions.publish(spark, path)
    return Build(feed_status_df, validated_warehouse, tables)


def summarize_warehouse(warehouse: Warehouse) -> DataFrame:
    """Return the row count, date range and sum of the main measure for each table, by feed or station."""

    def select_summary_columns(
        name: str, model: str, origin_expr: str, measure: str
    ) -> DataFrame:
        df = getattr(warehouse, model)
        day = "data" if "data" in df.columns else "date(NULL)"
        columns = named(
            table_name=f"'{name}'",
            origin=f"string({origin_expr})",
            day=day,
            value=f"bigint({measure})",
        )
        return df.select(*columns)

    combined_df = union_all(
        select_summary_columns(name, *spec)
        for name, spec in TABLE_SUMMARY_SPECS.items()
    )
    return combined_df.groupBy("table_name", "origin").agg(
        *named(
            n_rows="count(*)",
            first_date="min(day)",
            last_date="max(day)",
            total="sum(value)",
        )
    )
