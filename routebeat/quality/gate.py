"""Uniqueness, not-null and referential integrity checks that a feed must pass before it is published."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from routebeat.functions import literal, named
from routebeat.models import Warehouse
from routebeat.models.dimensions import STATION_DAY_KEY
from routebeat.models.marts import with_station
from routebeat.models.staging import ROW_KEYS
from routebeat.operators.joins import lookup_join
from routebeat.operators.unions import union_all
from routebeat.sinks.tables import write_table
from routebeat.sources.schemas import TIMETABLE_COLUMNS
from routebeat.workspace import materialize

# Columns that must not be null, by staging table.
REQUIRED_VALUES = {
    "stops": ("stop_id",),
    "routes": ("route_id",),
    "trips": ("trip_id", "route_id", "service_id"),
    "stop_times": ("stop_time_id", "trip_id", "stop_id", "stop_sequence"),
    "calendar": ("service_id",),
    "frequencies": ("frequency_id", "trip_id", "headway_secs"),
}
STAGED_KEYS = {**ROW_KEYS, "stop_times": "stop_time_id", "frequencies": "frequency_id"}
CHECK_KINDS = ("unique", "not_null", "relationships", "weather")


def find_duplicate_keys(warehouse: Warehouse) -> DataFrame:
    """Return each feed's duplicate keys with their total and distinct row counts.

    The first pass shuffles only a hash of each key. The few rows with a duplicate hash are then compared in full.
    """
    key = ["feed_id", "table_name", "key_value"]
    hashed_df = union_all(
        warehouse.raw(f"gtfs_{table}").selectExpr(
            "feed_id",
            f"'{table}' AS table_name",
            f"{ROW_KEYS[table]} AS key_value",
            f"array({', '.join(columns)}) AS cells",
        )
        for table, columns in TIMETABLE_COLUMNS.items()
    ).selectExpr("*", f"xxhash64({', '.join(key)}) AS key_hash")
    duplicate_hashes_df = materialize(
        hashed_df.groupBy("key_hash").count().filter("count > 1").select("key_hash")
    )
    return (
        lookup_join(hashed_df, duplicate_hashes_df, ["key_hash"], "left_semi")
        .groupBy(*key, "cells")
        .count()
        .groupBy(*key)
        .agg(*named(n_rows="sum(count)", n_versions="count(*)"))
        .filter("n_rows > 1 AND key_value IS NOT NULL")
    )


def count_missing_values(warehouse: Warehouse) -> DataFrame:
    """Count nulls after type casting, per feed and required column. Each table is scanned once."""

    def count_nulls(table: str, columns: tuple[str, ...]) -> DataFrame:
        count_exprs = {column: f"count_if({column} IS NULL)" for column in columns}
        counts_df = (
            getattr(warehouse, f"stg_{table}")
            .groupBy("feed_id")
            .agg(*named(n_rows="count(*)", **count_exprs))
        )
        stack_args = ", ".join(f"'{column}', {column}" for column in columns)
        return counts_df.selectExpr(
            "feed_id",
            f"'{table}' AS table_name",
            f"stack({len(columns)}, {stack_args}) AS (column_name, failures)",
            "n_rows",
        )

    return union_all(count_nulls(*check) for check in REQUIRED_VALUES.items()).filter(
        "failures > 0"
    )


def _find_orphans(
    check_name: str,
    child_df: DataFrame,
    parent_df: DataFrame,
    column: str,
    count_expr: str,
) -> DataFrame:
    join_key = ["feed_id", column]
    references_df = (
        child_df.filter(f"{column} IS NOT NULL")
        .groupBy(*join_key)
        .agg(*named(n_rows=count_expr))
    )
    orphans_df = references_df.join(
        parent_df.select(*join_key).distinct(), join_key, "left_anti"
    )
    return orphans_df.selectExpr(
        "feed_id",
        f"'{check_name}' AS check_name",
        f"{column} AS missing_value",
        "n_rows",
    )


def find_foreign_key_violations(warehouse: Warehouse) -> DataFrame:
    """Return orphaned references from trips to routes and services, and from fact rows to routes and weather days."""
    feed_days_df = with_station(warehouse.network_days, warehouse.feeds)
    missing_weather_df = lookup_join(
        feed_days_df, warehouse.dim_weather, STATION_DAY_KEY, "left_anti"
    ).selectExpr(
        "feed_id",
        "'fact.data' AS check_name",
        "string(data) AS missing_value",
        "n_fact_rows AS n_rows",
    )
    return union_all(
        [
            _find_orphans(
                "trips.route_id",
                warehouse.stg_trips,
                warehouse.stg_routes,
                "route_id",
                "count(*)",
            ),
            _find_orphans(
                "trips.service_id",
                warehouse.stg_trips,
                warehouse.stg_calendar,
                "service_id",
                "count(*)",
            ),
            _find_orphans(
                "fact.route_id",
                warehouse.runs,
                warehouse.stg_routes,
                "route_id",
                "sum(n_days)",
            ),
            missing_weather_df,
        ]
    )


def _count_key_violations(
    df: DataFrame, origin_column: str, key_column: str
) -> DataFrame:
    return (
        df.groupBy(*named(origin=origin_column, row_key=key_column))
        .count()
        .groupBy("origin")
        .agg(
            *named(
                n_rows="sum(count)",
                null_keys="sum(if(row_key IS NULL, count, 0))",
                repeated_keys="count_if(row_key IS NOT NULL AND count > 1)",
            )
        )
    )


def check_context_keys(warehouse: Warehouse) -> DataFrame:
    """Count null and duplicate keys in the weather readings per station and in the municipalities per state."""
    violations_by_source = {
        "weather": _count_key_violations(warehouse.stg_weather, "estacao", "clima_sk"),
        "population": _count_key_violations(
            warehouse.stg_population, "uf", "regiao_codigo"
        ),
    }
    return union_all(
        violations_df.selectExpr(
            f"'{source}' AS source_name", "*", "null_keys + repeated_keys = 0 AS passed"
        )
        for source, violations_df in violations_by_source.items()
    )


def run_feed_checks(warehouse: Warehouse) -> DataFrame:
    """Count each feed's failures by check kind and `subject` (the table, foreign key or station checked).

    The uniqueness and not-null checks for all six tables share one scan and one shuffle of only a few columns.
    """
    keys_df = union_all(
        getattr(warehouse, f"stg_{table}").selectExpr(
            "feed_id",
            f"{table_index} AS table_no",
            f"{STAGED_KEYS[table]} AS row_key",
            " + ".join(f"int({column} IS NULL)" for column in columns) + " AS nulls",
        )
        for table_index, (table, columns) in enumerate(REQUIRED_VALUES.items())
    )
    timetable_failures_df = (
        keys_df.groupBy("feed_id", "table_no", "row_key")
        .agg(*named(n_rows="count(*)", nulls="sum(nulls)"))
        .groupBy("feed_id", "table_no")
        .agg(
            *named(
                repeated="count_if(row_key IS NOT NULL AND n_rows > 1)",
                nulls="sum(nulls)",
            )
        )
        .selectExpr(
            "feed_id",
            f"{literal(list(REQUIRED_VALUES))}[table_no] AS subject",
            "stack(2, 'unique', repeated, 'not_null', nulls) AS (check_kind, failures)",
        )
    )
    grouped_orphans = find_foreign_key_violations(warehouse).groupBy(
        "feed_id", *named(subject="check_name", check_kind="'relationships'")
    )
    stations_df = _count_key_violations(
        warehouse.stg_weather, "estacao", "clima_sk"
    ).withColumnRenamed("origin", "estacao")
    weather_failures_df = lookup_join(
        warehouse.feeds, stations_df, ["estacao"]
    ).selectExpr(
        "feed_id",
        "estacao AS subject",
        "'weather' AS check_kind",
        "null_keys + repeated_keys AS failures",
    )
    return union_all(
        [
            timetable_failures_df,
            grouped_orphans.agg(*named(failures="sum(n_rows)")),
            weather_failures_df,
        ]
    )


def build_feed_report(findings_df: DataFrame) -> DataFrame:
    """Return one row per check kind for each feed with a timetable: the failure count and whether the feed passed."""
    sum_exprs = {
        kind: f"sum(if(check_kind = '{kind}', failures, 0))" for kind in CHECK_KINDS
    }
    stack_args = ", ".join(f"'{kind}', `{kind}`" for kind in CHECK_KINDS)
    return (
        findings_df.groupBy("feed_id")
        .agg(
            *named(
                **sum_exprs,
                feed_passed="sum(failures) = 0",
                has_timetable="bool_or(check_kind = 'unique')",
            )
        )
        .filter("has_timetable")
        .selectExpr(
            "feed_id",
            f"stack({len(CHECK_KINDS)}, {stack_args}) AS (check_kind, failures)",
            "feed_passed",
        )
    )


class QualityGateError(RuntimeError):
    """Raised when at least one feed fails a data quality check."""


@dataclass(frozen=True)
class QualityGateResult:
    """The stored report of a quality gate run."""

    report: DataFrame

    @cached_property
    def passed(self) -> bool:
        """Whether every feed passed every check."""
        return self.report.filter("NOT feed_passed").isEmpty()

    @property
    def verdicts(self) -> DataFrame:
        """One row per feed with its failure count (`n_failures`) and pass status (`published`)."""
        return self.report.groupBy("feed_id").agg(
            *named(n_failures="sum(failures)", published="every(feed_passed)")
        )


def run_quality_gate(warehouse: Warehouse, folder: str) -> QualityGateResult:
    """Run all checks on all feeds, writing detailed results to `dq_findings` and totals to `dq_report`."""
    findings_df = write_table(run_feed_checks(warehouse), folder, "dq_findings")
    return QualityGateResult(
        write_table(build_feed_report(findings_df), folder, "dq_report")
    )
