"""The dependency graph of the warehouse models."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from routebeat.models import calendars, dimensions, marts, staging, supply
from routebeat.operators.joins import lookup_join
from routebeat.period import DEFAULT_WINDOW, Period
from routebeat.sinks import versions
from routebeat.sinks.tables import MONTH_COLUMN, table_path, with_month
from routebeat.sources import population
from routebeat.sources.schemas import TIMETABLE_COLUMNS
from routebeat.sources.tables import MissingTableError, has_table, read_table
from routebeat.workspace import materialize

STAGING_MODELS = (
    *(f"stg_{table}" for table in TIMETABLE_COLUMNS),
    "stg_weather",
    "stg_population",
)
INTERMEDIATE_MODELS = (
    "pattern_supply",
    "service_dates",
    "int_route_day",
    "int_weather_day",
)
# Tables published by a build: feed tables contain only feeds that pass validation; shared tables are unfiltered.
FEED_TABLES = (
    "dim_stop",
    "dim_route",
    "fct_route_day",
    "mart_supply_daily",
    "mart_supply_route",
    "stop_passages",
)
SHARED_TABLES = ("dim_time", "dim_weather", "dim_population", "dim_feed")
# The subdirectory of a published warehouse that holds one version per build.
BUILDS = "builds"


class Warehouse:
    """Expose every model as a lazy DataFrame over one set of raw tables.

    Nothing is read or computed until a model is used, and Spark plans each result from the source scans. Assigning
    a DataFrame to a model, as `keep` does, overrides it for downstream models that have not been accessed yet.
    """

    models = (*STAGING_MODELS, *INTERMEDIATE_MODELS, *FEED_TABLES, *SHARED_TABLES)

    def __init__(
        self, table_reader: Callable[[str], DataFrame], window: Period = DEFAULT_WINDOW
    ):
        self.raw = table_reader
        self.window = window

    @classmethod
    def from_folder(
        cls, spark: SparkSession, data_dir: str, window: Period = DEFAULT_WINDOW
    ) -> Warehouse:
        """Create a warehouse from the input tables in `data_dir`, falling back to a build published there.

        An ingested `population` table of parsed towns takes precedence over the raw API payloads.
        """
        if not has_table(
            spark, data_dir, "gtfs_trips"
        ) and versions.get_latest_version_path(spark, f"{data_dir}/{BUILDS}"):
            return PublishedWarehouse.from_folder(spark, data_dir, window)
        warehouse = cls(partial(read_table, spark, data_dir), window)
        if has_table(spark, data_dir, "population"):
            warehouse.raw_population = spark.read.parquet(
                table_path(data_dir, "population")
            )
        return warehouse

    @classmethod
    def from_tables(
        cls, tables: Mapping[str, DataFrame], window: Period = DEFAULT_WINDOW
    ) -> Warehouse:
        """Create a warehouse from DataFrames keyed by input table name; parsed towns may be given as `population`."""
        warehouse = cls(tables.__getitem__, window)
        if "population" in tables:
            warehouse.raw_population = tables["population"]
        return warehouse

    def create_views(self, models: Iterable[str] | None = None) -> None:
        """Register the given models (all by default) as temporary views of the same names."""
        for model in models or self.models:
            getattr(self, model).createOrReplaceTempView(model)

    def keep(self, *models: str) -> Warehouse:
        """Materialize models in the given order so that downstream results can reuse them."""
        for model in models:
            setattr(self, model, materialize(getattr(self, model)))
        return self

    def keep_detailed_runs(self) -> Warehouse:
        """Materialize `detailed_runs` for reuse by both the fact table and the marts."""
        self.runs = self.keep("detailed_runs").detailed_runs
        return self

    def restricted_to(self, feeds: DataFrame) -> Warehouse:
        """Return a warehouse with stops, routes and supply filtered to the `feed_id` values in `feeds`."""
        subset = Warehouse(self.raw, self.window)
        for model in ("stg_stops", "stop_passages", "stg_routes", "detailed_runs"):
            salt_col = (
                "stop_id" if "stop_id" in getattr(self, model).columns else "route_id"
            )
            setattr(
                subset,
                model,
                lookup_join(
                    getattr(self, model),
                    feeds,
                    ["feed_id"],
                    "left_semi",
                    spread_by=salt_col,
                ),
            )
        subset.runs = subset.detailed_runs
        for name in SHARED_TABLES:
            setattr(subset, name, getattr(self, name))
        return subset

    @cached_property
    def feeds(self) -> DataFrame:
        return self.raw("feeds")

    @cached_property
    def raw_population(self) -> DataFrame:
        return population.parse_towns(self.raw("population_payloads"))

    @cached_property
    def stg_stops(self) -> DataFrame:
        return staging.stops(self.raw("gtfs_stops"))

    @cached_property
    def stg_routes(self) -> DataFrame:
        return staging.routes(self.raw("gtfs_routes"))

    @cached_property
    def stg_trips(self) -> DataFrame:
        return staging.trips(self.raw("gtfs_trips"))

    @cached_property
    def stg_stop_times(self) -> DataFrame:
        return staging.stop_times(self.raw("gtfs_stop_times"))

    @cached_property
    def stg_calendar(self) -> DataFrame:
        return staging.calendar(self.raw("gtfs_calendar"))

    @cached_property
    def stg_frequencies(self) -> DataFrame:
        return staging.frequencies(self.raw("gtfs_frequencies"))

    @cached_property
    def stg_weather(self) -> DataFrame:
        return staging.weather(self.raw("weather_hours"), self.window)

    @cached_property
    def stg_population(self) -> DataFrame:
        return staging.population(self.raw_population)

    @cached_property
    def calendar_spans(self) -> DataFrame:
        return calendars.calendar_spans(self.stg_calendar, self.window)

    @cached_property
    def services(self) -> DataFrame:
        return calendars.merge_spans(self.calendar_spans, calendars.SERVICE_KEY)

    @cached_property
    def service_dates(self) -> DataFrame:
        return calendars.service_dates(self.calendar_spans)

    @cached_property
    def service_day_counts(self) -> DataFrame:
        return calendars.service_day_counts(self.calendar_spans)

    @cached_property
    def patterns(self) -> DataFrame:
        return supply.pattern_departures(self.stg_trips, self.stg_frequencies)

    @cached_property
    def pattern_supply(self) -> DataFrame:
        return supply.with_stop_counts(self.patterns, self.stg_stop_times)

    @cached_property
    def runs(self) -> DataFrame:
        """Departures and headway per route and run. Avoids scanning stop times, by far the largest table."""
        return supply.supply_runs(self.patterns, self.services)

    @cached_property
    def detailed_runs(self) -> DataFrame:
        return supply.detailed_runs(self.pattern_supply, self.stg_trips, self.services)

    @cached_property
    def route_days(self) -> DataFrame:
        """Fact table rows with only the departure and headway measures."""
        return calendars.runs_to_days(self.runs)

    @cached_property
    def network_days(self) -> DataFrame:
        return marts.network_days(self.runs)

    @cached_property
    def int_route_day(self) -> DataFrame:
        return supply.unrounded_route_days(self.detailed_runs)

    @cached_property
    def int_weather_day(self) -> DataFrame:
        return dimensions.aggregate_daily_weather(self.stg_weather)

    @cached_property
    def dim_feed(self) -> DataFrame:
        return self.feeds

    @cached_property
    def dim_time(self) -> DataFrame:
        return dimensions.build_dim_time(self.calendar_spans, self.window)

    @cached_property
    def dim_route(self) -> DataFrame:
        return dimensions.build_dim_route(self.stg_routes)

    @cached_property
    def dim_stop(self) -> DataFrame:
        return self.stg_stops

    @cached_property
    def dim_weather(self) -> DataFrame:
        return dimensions.with_rain_flag(self.int_weather_day)

    @cached_property
    def dim_population(self) -> DataFrame:
        return self.stg_population.select("regiao_codigo", "regiao_nome", "populacao")

    @cached_property
    def fct_route_day(self) -> DataFrame:
        return supply.fact(self.detailed_runs)

    @cached_property
    def monthly_fact(self) -> DataFrame:
        return supply.monthly_fact(self.detailed_runs)

    @cached_property
    def stop_passages(self) -> DataFrame:
        return marts.stop_passages(self.stg_stop_times)

    @cached_property
    def mart_supply_daily(self) -> DataFrame:
        return marts.build_daily_supply_mart(
            self.network_days, self.feeds, self.dim_weather
        )

    @cached_property
    def mart_supply_route(self) -> DataFrame:
        return marts.build_route_supply_mart(self.runs)


def _stored_table_property(name: str) -> cached_property:
    def read(warehouse: Warehouse) -> DataFrame:
        df = warehouse.raw(name)
        if MONTH_COLUMN in df.columns:
            df = df.filter(
                Period(
                    warehouse.window.start.replace(day=1), warehouse.window.end
                ).holds(MONTH_COLUMN)
            )
        return (
            df.filter(warehouse.window.holds()).drop(MONTH_COLUMN)
            if "data" in df.columns
            else df
        )

    return cached_property(read)


class PublishedWarehouse(Warehouse):
    """A build's published tables, filtered to the date window. Reports read them without recomputing supply."""

    models = (*FEED_TABLES, *SHARED_TABLES)

    feeds = _stored_table_property("dim_feed")
    dim_time = _stored_table_property("dim_time")
    dim_route = _stored_table_property("dim_route")
    dim_stop = _stored_table_property("dim_stop")
    dim_weather = _stored_table_property("dim_weather")
    dim_population = _stored_table_property("dim_population")
    fct_route_day = _stored_table_property("fct_route_day")
    route_days = _stored_table_property("fct_route_day")
    mart_supply_daily = _stored_table_property("mart_supply_daily")
    network_days = _stored_table_property("mart_supply_daily")
    stop_passages = _stored_table_property("stop_passages")

    @classmethod
    def from_folder(
        cls, spark: SparkSession, data_dir: str, window: Period = DEFAULT_WINDOW
    ) -> Warehouse:
        """Open the latest complete build. The instance stays pinned to it even if a newer one is published."""
        path = versions.get_latest_version_path(spark, f"{data_dir}/{BUILDS}")
        if path is None:
            raise MissingTableError(
                f"No warehouse is published in {data_dir}; build one into that folder first"
            )

        def read(name: str) -> DataFrame:
            if name not in cls.models:
                raise MissingTableError(
                    f"This job needs the raw table {name}, but {data_dir} is a published warehouse"
                )
            if not has_table(spark, path, name):
                raise MissingTableError(
                    f"The warehouse in {path} has lost its table {name}; build it again"
                )
            return spark.read.parquet(table_path(path, name))

        return cls(read, window)

    def keep(self, *models: str) -> Warehouse:
        """Skip materialization, since all models are read from stored tables."""
        return self

    @cached_property
    def monthly_fact(self) -> DataFrame:
        return with_month(self.fct_route_day)

    @cached_property
    def runs(self) -> DataFrame:
        return supply.fact_as_runs(self.fct_route_day)

    @cached_property
    def mart_supply_route(self) -> DataFrame:
        """The stored mart if the date window covers the entire build; otherwise re-aggregated for the window."""
        covers_all_dates = (
            self.raw("dim_time").filter(f"NOT {self.window.holds()}").isEmpty()
        )
        return (
            self.raw("mart_supply_route")
            if covers_all_dates
            else marts.build_route_supply_mart(self.runs)
        )
