"""Input table schemas and schema validation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

# GTFS tables and columns used by the warehouse. All columns are strings, so IDs keep their leading zeros.
TIMETABLE_COLUMNS = {
    "stops": ("stop_id", "stop_name", "stop_lat", "stop_lon"),
    "routes": ("route_id", "route_short_name", "route_long_name", "route_type"),
    "trips": (
        "route_id",
        "service_id",
        "trip_id",
        "trip_headsign",
        "direction_id",
        "shape_id",
    ),
    "stop_times": (
        "trip_id",
        "arrival_time",
        "departure_time",
        "stop_id",
        "stop_sequence",
    ),
    "calendar": ("service_id", *WEEKDAYS, "start_date", "end_date"),
    "frequencies": ("trip_id", "start_time", "end_time", "headway_secs"),
}
OPTIONAL_COLUMNS = ("route_long_name", "trip_headsign", "direction_id", "shape_id")
REQUIRED_COLUMNS = {
    table: tuple(column for column in columns if column not in OPTIONAL_COLUMNS)
    for table, columns in TIMETABLE_COLUMNS.items()
}

TABLE_SCHEMAS = {
    "feeds": "feed_id bigint, feed_name string, estacao string, regiao_codigo string",
    **{
        f"gtfs_{table}": ", ".join(
            ["feed_id bigint", *(f"{column} string" for column in columns)]
        )
        for table, columns in TIMETABLE_COLUMNS.items()
    },
    "feed_archives": "archive_id bigint, feed_id bigint, fetched_at timestamp_ntz, content binary",
    "weather_hours": (
        "data date, hora_utc string, estacao string, uf string, precipitacao_mm double, temperatura_c double, "
        "received_at timestamp_ntz"
    ),
    "weather_files": "file_id bigint, file_name string, fetched_at timestamp_ntz, content binary",
    "population_payloads": "payload_id bigint, uf string, fetched_at timestamp_ntz, body string",
    "demand_scenarios": (
        "scenario_id bigint, feed_id bigint, route_short_name string, iso_dia_semana int, mes int, "
        "precipitacao double, temperatura double, requested_at timestamp_ntz"
    ),
}

# Columns and types a raw dataset must have to be loaded into the warehouse; extra columns are allowed.
REQUIRED_TYPES = {
    **{
        f"gtfs_{table}": dict.fromkeys(columns, "string")
        for table, columns in REQUIRED_COLUMNS.items()
    },
    "weather_hours": {
        "data": "date",
        "estacao": "string",
        "precipitacao_mm": "double",
        "temperatura_c": "double",
    },
    "population": {"regiao_codigo": "string", "valor": "bigint"},
}


class SchemaError(ValueError):
    """Raised when required columns are missing or have the wrong type."""


def find_schema_errors(df: DataFrame, expected_types: Mapping[str, str]) -> list[str]:
    """Return an error message for each expected column that is missing or has the wrong type."""
    actual_types = dict(df.dtypes)
    return [
        (
            f"column {column} is {actual_types[column]}, not {dtype}"
            if column in actual_types
            else f"column {column} is missing"
        )
        for column, dtype in sorted(expected_types.items())
        if actual_types.get(column) != dtype
    ]


def validate_schemas(datasets: Mapping[str, DataFrame]) -> None:
    """Validate raw datasets, keyed by name, and report all mismatches in a single SchemaError."""
    errors = [
        f"{name}: {error}"
        for name, df in datasets.items()
        for error in find_schema_errors(df, REQUIRED_TYPES[name])
    ]
    if errors:
        raise SchemaError("; ".join(errors))
