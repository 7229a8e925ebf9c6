"""Data quality issues that violate no key constraint, and so pass the quality gate, but distort metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from routebeat.functions import clock_seconds, named
from routebeat.models.supply import TRIP_KEY
from routebeat.operators.ordering import find_date_gaps, over
from routebeat.operators.unions import union_all
from routebeat.period import Period

WINDOW_FAULTS = {
    "n_unreadable": "start_secs IS NULL OR end_secs IS NULL OR headway_secs IS NULL",
    "n_no_headway": "headway_secs <= 0",
    "n_backward": "end_secs < start_secs",
}


def find_invalid_frequency_windows(frequencies_df: DataFrame) -> DataFrame:
    """Return trips whose frequency windows are unparseable, reversed, overlapping or ignored (headway <= 0).

    Overlap is computed with a sweep line over window start and end times. Events are pre-aggregated by second,
    so the sweep processes each second of a trip's day once, however many windows share it.
    """
    fault_expr = (
        "CASE "
        + " ".join(f"WHEN {rule} THEN '{name}'" for name, rule in WINDOW_FAULTS.items())
        + " END"
    )
    count_exprs = {"n_windows": "count_if(step = 1)"} | {
        name: f"count_if(step = 1 AND fault = '{name}')" for name in WINDOW_FAULTS
    }
    over_clause = over(TRIP_KEY, ["moment"])
    return (
        frequencies_df.filter("trip_id IS NOT NULL")
        .selectExpr(*TRIP_KEY, "start_secs", "end_secs", f"{fault_expr} AS fault")
        .selectExpr(
            *TRIP_KEY, "fault", "stack(2, start_secs, 1, end_secs, -1) AS (edge, step)"
        )
        .groupBy(*TRIP_KEY, *named(moment="if(fault IS NULL, edge, NULL)"))
        .agg(*named(opened="sum(step)", **count_exprs))
        .select(
            "*",
            *named(
                n_open=f"sum(opened) {over_clause}",
                secs=f"lead(moment) {over_clause} - moment",
            ),
        )
        .groupBy(*TRIP_KEY)
        .agg(
            *named(
                **{name: f"sum({name})" for name in count_exprs},
                covered_secs="sum(if(n_open > 0, secs, 0))",
                overlap_secs="sum(if(n_open > 1, (n_open - 1) * secs, 0))",
            )
        )
        .filter(
            " OR ".join(f"{metric} > 0" for metric in (*WINDOW_FAULTS, "overlap_secs"))
        )
    )


def count_invalid_stop_times(
    stop_times_df: DataFrame, stops_df: DataFrame, trips_df: DataFrame
) -> DataFrame:
    """Count each feed's stop times with an unknown stop or trip, an unparseable time, or departure before arrival.

    IDs are matched with a union and aggregation instead of a join, so individual stop times are never shuffled
    and no task holds a copy of a whole parent table.
    """

    def count_orphans(column: str, parent_df: DataFrame, alias: str) -> DataFrame:
        key = ["feed_id", column]
        ids_df = union_all(
            [
                stop_times_df.selectExpr(*key, "false AS listed"),
                parent_df.selectExpr(*key, "true AS listed"),
            ]
        )
        id_counts_df = (
            ids_df.filter(f"{column} IS NOT NULL")
            .groupBy(*key)
            .agg(*named(listed="any(listed)", n_rows="count(*)"))
        )
        return id_counts_df.filter("NOT listed").selectExpr(
            "feed_id", f"n_rows AS {alias}"
        )

    is_unparseable = "arrival_time IS NOT NULL AND arrival IS NULL OR departure_time IS NOT NULL AND departure IS NULL"
    time_counts_df = (
        stop_times_df.select(
            "*",
            *named(
                arrival=clock_seconds("arrival_time"),
                departure=clock_seconds("departure_time"),
            ),
        )
        .groupBy("feed_id")
        .agg(
            *named(
                n_calls="count(*)",
                n_unreadable=f"count_if({is_unparseable})",
                n_backward="count_if(departure < arrival)",
            )
        )
    )
    counts_df = union_all(
        [
            time_counts_df,
            count_orphans("stop_id", stops_df, "n_unknown_stop"),
            count_orphans("trip_id", trips_df, "n_unknown_trip"),
        ]
    )
    return counts_df.groupBy("feed_id").agg(
        *named(**{name: f"coalesce(sum({name}), 0)" for name in counts_df.columns[1:]})
    )


def find_rain_coverage_gaps(
    weather_df: DataFrame, readings_df: DataFrame, feeds_df: DataFrame, window: Period
) -> DataFrame:
    """Return each station's date ranges without precipitation data, with the number of feeds that use the station.

    Covers stations that appear in `readings_df` on any date or are referenced by a feed. `weather_df` holds
    their daily records.
    """
    null_rain_df = weather_df.filter("precipitacao_total_mm IS NULL").select(
        "estacao", "data"
    )
    stations_df = (
        union_all(
            [
                readings_df.select("estacao"),
                feeds_df.select("estacao", "feed_id"),
                null_rain_df,
            ]
        )
        .filter("estacao IS NOT NULL")
        .groupBy("estacao")
        .agg(*named(n_feeds="count(feed_id)", rainless="collect_list(data)"))
    )
    gaps_df = find_date_gaps(
        stations_df.select("estacao"),
        weather_df.filter("precipitacao_total_mm IS NOT NULL"),
        window,
    )
    return gaps_df.join(stations_df, "estacao").selectExpr(
        *gaps_df.columns,
        "n_days - size(filter(rainless, day -> day BETWEEN gap_start AND gap_end)) AS n_absent_days",
        "n_feeds",
    )
