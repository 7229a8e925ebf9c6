"""Incremental maintenance of a fact table whose date window rolls forward monthly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routebeat.functions import named, one_of
from routebeat.models import Warehouse
from routebeat.models.supply import FACT_SCHEMA
from routebeat.operators.unions import union_all
from routebeat.period import Period
from routebeat.sinks import files
from routebeat.sinks.loads import FIRST_LOAD, IncrementalTables
from routebeat.sinks.tables import MONTH_COLUMN
from routebeat.sources.tables import local_table

FACT_TABLE = "fct_route_day"
# Tracks the date range that the fact table covers in each month. The range is null once the month has expired.
COVERAGE_TABLE = "fact_months"
SCHEMAS = {
    FACT_TABLE: f"{FACT_SCHEMA}, {MONTH_COLUMN} date",
    COVERAGE_TABLE: f"{MONTH_COLUMN} date, first_day date, last_day date",
}


class MonthlyFact(IncrementalTables):
    """A fact table in which each load adds, replaces or expires whole month partitions.

    Each month of a load has its own directory, so readers scan only live partitions, expired partitions can be
    deleted individually, and loads never need compaction.
    """

    def _month_paths(self, loads: list[int]) -> dict[str, bool]:
        """Map each month partition path in `loads` to whether it is still live after those loads."""
        latest_loads = (
            self._scan(COVERAGE_TABLE, loads)
            .groupBy(MONTH_COLUMN)
            .max("load_no")
            .collect()
            if loads
            else []
        )
        live_paths = {
            f"{self._path(FACT_TABLE, load)}/{MONTH_COLUMN}={month}"
            for month, load in latest_loads
        }
        folders = (self._path(FACT_TABLE, load) for load in loads)
        stored_paths = (
            f"{folder}/{name}"
            for folder in folders
            for name in files.list_names(self.spark, folder)
        )
        return {
            path: path in live_paths
            for path in stored_paths
            if f"/{MONTH_COLUMN}=" in path
        }

    def read(
        self,
        name: str,
        as_of: int | None = None,
        since: int = FIRST_LOAD,
        where: str = "true",
    ) -> DataFrame:
        if name != FACT_TABLE:
            return super().read(name, as_of, since, where)
        month_paths = self._month_paths(
            [load for load in self.live_loads(as_of) if load >= since]
        )
        if live_paths := [path for path, is_live in month_paths.items() if is_live]:
            return (
                self._read_paths(FACT_TABLE, live_paths).filter(where).drop("load_no")
            )
        return local_table(self.spark, SCHEMAS[FACT_TABLE])

    def obsolete_paths(self) -> list[str]:
        """Return the paths of expired and replaced month partitions, for a retention job to delete."""
        return [
            path
            for path, is_live in self._month_paths(self.live_loads()).items()
            if not is_live
        ]

    def _loads_to_merge(self) -> list[int]:
        return []


def fact_store(spark: SparkSession, folder: str) -> MonthlyFact:
    """Return the store for the rolling fact table in `folder`."""
    return MonthlyFact(
        spark,
        folder,
        SCHEMAS,
        [MONTH_COLUMN],
        COVERAGE_TABLE,
        {FACT_TABLE: [MONTH_COLUMN]},
    )


def sync_fact_to_window(store: IncrementalTables, warehouse: Warehouse) -> None:
    """Update the fact table to cover exactly the warehouse window, computing only months with new date ranges."""
    current = {
        month: Period(*bounds)
        for month, *bounds in store.read(COVERAGE_TABLE).dropna().collect()
    }
    target = {
        period.start.replace(day=1): period for period in warehouse.window.months()
    }
    to_load = {
        month: period
        for month, period in target.items()
        if current.get(month) != period
    }
    changes = [
        {MONTH_COLUMN: month, "first_day": period.start, "last_day": period.end}
        for month, period in to_load.items()
    ]
    changes += [{MONTH_COLUMN: month} for month in current if month not in target]
    if not changes:
        return
    fact_df = local_table(store.spark, SCHEMAS[FACT_TABLE])
    if to_load:
        scoped_warehouse = Warehouse(
            warehouse.raw,
            Period(to_load[min(to_load)].start, to_load[max(to_load)].end),
        )
        fact_df = scoped_warehouse.monthly_fact.filter(one_of(MONTH_COLUMN, to_load))
    store.load(
        {
            FACT_TABLE: fact_df,
            COVERAGE_TABLE: local_table(store.spark, SCHEMAS[COVERAGE_TABLE], changes),
        }
    )


def window_change_report(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return fact row counts before and after a window change, and the resulting departures, per feed and month."""
    return (
        union_all(
            [
                before_df.selectExpr("feed_id", MONTH_COLUMN, "1 AS was_stored"),
                after_df.select("feed_id", MONTH_COLUMN, "n_viagens"),
            ]
        )
        .groupBy("feed_id", MONTH_COLUMN)
        .agg(
            *named(
                rows_before="count(was_stored)",
                rows_after="count(n_viagens)",
                total_viagens="coalesce(sum(n_viagens), 0)",
            )
        )
        .selectExpr(
            "feed_id",
            f"year({MONTH_COLUMN}) AS ano",
            f"month({MONTH_COLUMN}) AS mes",
            "CASE WHEN rows_before = 0 THEN 'added' WHEN rows_after = 0 THEN 'removed' ELSE 'kept' END AS change_type",
            "rows_before",
            "rows_after",
            "total_viagens",
        )
    )
