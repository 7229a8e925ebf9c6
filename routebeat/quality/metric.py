"""A sanity check of the supply metric against a known example, run by every build before publishing."""

from __future__ import annotations

from pyspark.sql import SparkSession

from routebeat.models import supply

EXAMPLE_TRIPS = "VALUES (1L, 'timed', 'R', 'S'), (1L, 'untimed', 'R', 'S') AS t(feed_id, trip_id, route_id, service_id)"
EXAMPLE_WINDOWS = """
    VALUES (1L, 'timed', 21600L, 25200L, 600), (1L, 'timed', 25200L, 28800L, 1200), (1L, 'timed', 28800L, 32400L, 0)
    AS t(feed_id, trip_id, start_secs, end_secs, headway_secs)
"""
# One hour each at 10- and 20-minute headways gives 9 departures and a 15-minute average; a headway of 0 is ignored.
EXPECTED_METRICS = {"timed": (9.0, 900.0), "untimed": (0.0, None)}


class MetricError(RuntimeError):
    """Raised when the supply metric doesn't produce the expected result for the example data."""


def verify_supply_metric(spark: SparkSession) -> None:
    """Raise `MetricError` unless the example's departures and headway match the hand-calculated values."""
    patterns_df = supply.pattern_departures(
        spark.sql(EXAMPLE_TRIPS), spark.sql(EXAMPLE_WINDOWS)
    )
    actual = {
        row.trip_id: (row.partidas_dia, row.headway_med_secs)
        for row in patterns_df.collect()
    }
    if actual != EXPECTED_METRICS:
        raise MetricError(
            f"The supply metric gives {actual} on its example instead of {EXPECTED_METRICS}"
        )
