"""Compact representations of service calendars, exploded to individual dates as late as possible.

A *span* is a date range from `first_day` to `last_day` with `weekly`, an array of seven occurrence counts, one per
weekday starting on Monday. A *run* is a weekly recurrence: `n_days` dates one week apart, starting at `first_date`.
Joins and aggregations operate on these. Individual dates are generated last, so they never need to be shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from routebeat.functions import day_key, is_weekend, iso_weekday, literal, named
from routebeat.operators.ordering import over
from routebeat.period import Period
from routebeat.session import get_shuffle_partitions
from routebeat.sinks.tables import MONTH_COLUMN
from routebeat.sources.schemas import WEEKDAYS

SERVICE_KEY = ("feed_id", "service_id")
SPAN_COLUMNS = ("first_day", "last_day", "weekly")


def calendar_spans(calendar: DataFrame, window: Period) -> DataFrame:
    """Return one span per staged calendar row that overlaps the window, clipped to the window."""
    start = literal(window.start)
    end = literal(window.end)
    flags = ", ".join(f"if({weekday} = 1, 1L, 0L)" for weekday in WEEKDAYS)
    span = (
        f"struct(greatest(start_date, {start}), least(end_date, {end}), array({flags}))"
    )
    in_window = (
        f"start_date <= end_date AND start_date <= {end} AND end_date >= {start}"
    )
    # Use a generator: a filter would be pushed down below the casts and parse both dates several times.
    return calendar.selectExpr(
        *SERVICE_KEY,
        f"inline(if({in_window}, array({span}), NULL)) AS ({', '.join(SPAN_COLUMNS)})",
    )


def merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's duplicate and overlapping spans into disjoint spans, summing their weekday counts."""
    window_spec = over(keys, ["edge"])
    deltas = {
        weekday: f"sum(sign * weekly[{index}])"
        for index, weekday in enumerate(WEEKDAYS)
    }
    return (
        spans.selectExpr(
            *keys,
            "weekly",
            "stack(2, first_day, 1, date_add(last_day, 1), -1) AS (edge, sign)",
        )
        .groupBy(*keys, "edge")
        .agg(*named(**deltas))
        .selectExpr(
            *keys,
            "edge AS first_day",
            f"date_sub(lead(edge) {window_spec}, 1) AS last_day",
            f"array({', '.join(f'sum({weekday}) {window_spec}' for weekday in WEEKDAYS)}) AS weekly",
        )
        .filter("array_max(weekly) > 0")
    )


def spans_to_runs(spans: DataFrame) -> DataFrame:
    """Explode each span into one run per active weekday, with that weekday's count in `times`."""
    return (
        spans.selectExpr("*", "posexplode(weekly) AS (day_no, times)")
        .selectExpr(
            "*",
            "date_add(first_day, pmod(day_no - weekday(first_day), 7)) AS first_date",
        )
        .filter("times > 0 AND first_date <= last_day")
        .selectExpr(
            f"* EXCEPT (day_no, {', '.join(SPAN_COLUMNS)})",
            "int(datediff(last_day, first_date) div 7) + 1 AS n_days",
        )
    )


def runs_to_days(runs: DataFrame) -> DataFrame:
    """Explode each run into one row per date, with the date in `data`."""
    weeks = runs.selectExpr("*", "explode(sequence(0, n_days - 1)) AS week_no")
    return weeks.selectExpr(
        "* EXCEPT (first_date, n_days, week_no)",
        "date_add(first_date, 7 * week_no) AS data",
    )


def split_runs_by_month(runs: DataFrame) -> DataFrame:
    """Split runs at month boundaries and add the month partition column."""
    months = "sequence(trunc(first_date, 'month'), date_add(first_date, 7 * (n_days - 1)), INTERVAL 1 MONTH)"
    week_bounds = named(
        skipped=f"int(greatest(datediff({MONTH_COLUMN}, first_date) + 6, 0) div 7)",
        reached=f"least(n_days, int(datediff(last_day({MONTH_COLUMN}), first_date) div 7) + 1)",
    )
    return (
        runs.selectExpr("*", f"explode({months}) AS {MONTH_COLUMN}")
        .select("*", *week_bounds)
        .selectExpr(
            "* EXCEPT (first_date, n_days, skipped, reached)",
            "date_add(first_date, 7 * skipped) AS first_date",
            "reached - skipped AS n_days",
        )
    )


def service_dates(spans: DataFrame) -> DataFrame:
    """Return one row per calendar row and active service date."""
    # Repartition first: a few bytes of calendar explode into a year of rows, so the input splits are far too few.
    repartitioned = spans.repartition(get_shuffle_partitions(spans.sparkSession))
    return runs_to_days(spans_to_runs(repartitioned)).selectExpr(
        "feed_id",
        f"{day_key('service_id')} AS servico_data_sk",
        "service_id",
        "data",
        f"{iso_weekday('data')} AS iso_dia_semana",
    )


def service_day_counts(spans: DataFrame) -> DataFrame:
    """Count each service's dates on working days and on weekends."""
    weekend = is_weekend("first_date")
    counts = named(
        working_days=f"sum(if({weekend}, 0, times * n_days))",
        weekend_days=f"sum(if({weekend}, times * n_days, 0))",
    )
    return spans_to_runs(spans).groupBy(*SERVICE_KEY).agg(*counts)
