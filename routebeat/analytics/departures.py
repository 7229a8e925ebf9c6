"""Timetable metrics: wait times at each stop and supply on segments between consecutive stops."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from routebeat.analytics import route_sets
from routebeat.functions import clock_seconds, named, one_of
from routebeat.models.calendars import SERVICE_KEY
from routebeat.models.marts import STOP_KEY
from routebeat.models.supply import TRIP_KEY
from routebeat.operators.joins import (
    TASK_COLUMN,
    grouped_join,
    find_oversized_groups,
    shuffled_join,
)
from routebeat.operators.ordering import over, with_lead
from routebeat.operators.unions import union_all
from routebeat.period import Period
from routebeat.session import get_shuffle_partitions
from routebeat.workspace import materialize

SEGMENT_KEY = ("feed_id", "from_stop_id", "to_stop_id")
MAX_SERVICE_DAY_SECS = 48 * 3600
# Each stop's day is processed in slices of this length, which caps the departure times a task holds for one stop.
SLICE_SECS = 4 * 3600
# Number of frequency windows expanded per batch before their departure times are merged into the slice's array.
WINDOWS_PER_MERGE = 64
EARTH_RADIUS_M = 6_371_000


def _get_trip_windows(
    trips: DataFrame,
    services: DataFrame,
    frequencies: DataFrame,
    stop_visits: DataFrame,
) -> DataFrame:
    """Return the valid frequency windows of active trips, with each trip's `earliest` departure and `n_calls`."""
    active_trips = (
        shuffled_join(trips, services, SERVICE_KEY, "left_semi", spread_by="trip_id")
        .select(*TRIP_KEY)
        .distinct()
    )
    is_valid = f"headway_secs > 0 AND start_secs BETWEEN 0 AND end_secs - 1 AND end_secs <= {MAX_SERVICE_DAY_SECS}"
    windows = frequencies.filter(is_valid).select(
        *TRIP_KEY, "start_secs", "end_secs", "headway_secs"
    )
    trip_starts = shuffled_join(
        stop_visits.groupBy(*TRIP_KEY).agg(
            *named(earliest="min(secs)", n_calls="count(*)")
        ),
        active_trips,
        TRIP_KEY,
    )
    return shuffled_join(windows, trip_starts, TRIP_KEY).distinct()


def _find_large_feeds(stop_visits: DataFrame, windows: DataFrame) -> list[int]:
    """Find feeds too large for one task, counting their stop visits plus the rows from joining visits to windows."""
    row_counts = union_all(
        [
            stop_visits.selectExpr("feed_id", "1L AS n_calls"),
            windows.select("feed_id", "n_calls"),
        ]
    )
    feed_sizes = materialize(
        row_counts.groupBy("feed_id").agg(*named(n_rows="sum(n_calls)"))
    )
    return find_oversized_groups(feed_sizes, "feed_id", "n_rows")


def _build_stop_windows(visit_windows: DataFrame, stop_key: Sequence[str]) -> DataFrame:
    """Shift frequency windows by each stop's offset and split them by `slice`, with slice-relative `start` and `end`."""
    shifted_bounds = named(
        first="start_secs + secs - earliest", last="end_secs - 1 + secs - earliest"
    )
    slices = visit_windows.select(
        *stop_key, "headway_secs", *shifted_bounds
    ).selectExpr(
        "*",
        f"explode(sequence(first - first % {SLICE_SECS}, last, {SLICE_SECS}L)) AS slice",
    )
    start = "greatest(first, slice + pmod(first - slice, headway_secs))"
    end = f"least(last, slice + {SLICE_SECS - 1})"
    relative_bounds = named(start=f"int({start} - slice)", end=f"int({end} - slice)")
    return slices.select(*stop_key, "slice", "headway_secs", *relative_bounds).filter(
        "start <= end"
    )


def _aggregate_waits(stop_windows: DataFrame, stop_key: Sequence[str]) -> DataFrame:
    """Aggregate departure times and gaps per stop. Windows are expanded into arrays to avoid one row per departure."""
    expanded_times_sql = f"transform(slice(windows, at, {WINDOWS_PER_MERGE}), w -> sequence(w.start, w.end, w.headway_secs))"
    merged_times_sql = f"""aggregate(
        sequence(1, size(windows), {WINDOWS_PER_MERGE}),
        cast(array() AS array<int>),
        (times, at) -> array_union(times, flatten({expanded_times_sql})))"""
    departure_times = (
        stop_windows.groupBy(*stop_key, "slice")
        .agg(*named(windows="collect_set(struct(start, end, headway_secs))"))
        .select(*stop_key, "slice", *named(times=f"sort_array({merged_times_sql})"))
    )
    slice_gaps = departure_times.selectExpr(
        "*",
        "transform(slice(times, 2, size(times)), (secs, at) -> secs - times[at]) AS gaps",
    )
    slice_stats = slice_gaps.select(
        *stop_key,
        *named(
            n_times="size(times)",
            first="slice + times[0]",
            last="slice + element_at(times, -1)",
            longest="array_max(gaps)",
            squares="aggregate(gaps, 0L, (total, gap) -> total + gap * gap)",
        ),
    )
    return (
        slice_stats.selectExpr(
            "*", f"first - lag(last) {over(stop_key, ['first'])} AS gap"
        )
        .groupBy(*stop_key)
        .agg(
            *named(
                n_times="sum(n_times)",
                first_secs="min(first)",
                last_secs="max(last)",
                max_gap_secs="max(greatest(longest, gap))",
                mean_wait_secs="try_divide(sum(squares + coalesce(pow(gap, 2), 0)), 2 * (max(last) - min(first)))",
            )
        )
    )


def stop_waits(
    trips: DataFrame, services: DataFrame, frequencies: DataFrame, stop_times: DataFrame
) -> DataFrame:
    """Summarize each stop's distinct departure times and gaps for a day on which only `services` are active.

    A trip departs once per headway in its frequency windows, and each stop visit keeps its time offset from the
    trip's earliest visit. The mean wait assumes riders arrive uniformly between the first and last departure.

    Joining stop visits to windows produces far more rows than either input, so each feed is joined and aggregated
    in one task. The join output is shuffled by stop and slice only for feeds too large for a single task.
    """
    stop_visits = materialize(
        stop_times.select(
            *TRIP_KEY, "stop_id", *named(secs=clock_seconds("departure_time"))
        )
    ).dropna()
    windows = materialize(_get_trip_windows(trips, services, frequencies, stop_visits))
    is_large = one_of("feed_id", _find_large_feeds(stop_visits, windows))
    small_feed_pairs = grouped_join(
        stop_visits.filter(f"NOT {is_large}"),
        windows.filter(f"NOT {is_large}"),
        TRIP_KEY,
        "feed_id",
    )
    large_feed_pairs = shuffled_join(
        stop_visits.filter(is_large), windows.filter(is_large), TRIP_KEY
    )
    small_feed_windows = _build_stop_windows(small_feed_pairs, [TASK_COLUMN, *STOP_KEY])
    large_feed_windows = _build_stop_windows(large_feed_pairs, STOP_KEY).repartition(
        get_shuffle_partitions(stop_visits.sparkSession), *STOP_KEY, "slice"
    )
    return union_all(
        [
            _aggregate_waits(small_feed_windows, [TASK_COLUMN, *STOP_KEY]).drop(
                TASK_COLUMN
            ),
            _aggregate_waits(large_feed_windows, STOP_KEY),
        ]
    )


def _build_trip_segments(stop_times: DataFrame) -> DataFrame:
    """Pair each trip's consecutive visits to different stops, with running time in seconds (null if unknown or negative)."""
    # The prefix sorts null times last. Time strings are parsed after the shuffle to keep the shuffled rows narrow.
    sortable_times = {
        event: f"coalesce(concat('0', {event}_time), '1')"
        for event in ("arrival", "departure")
    }
    stop_visits = stop_times.dropna(
        subset=["trip_id", "stop_id", "stop_sequence"]
    ).select(*TRIP_KEY, "stop_sequence", "stop_id", *named(**sortable_times))
    visit_pairs = with_lead(
        stop_visits,
        TRIP_KEY,
        ["stop_sequence", "stop_id", *sortable_times],
        "struct(stop_id, arrival)",
        "following",
    )
    return (
        visit_pairs.filter("following.stop_id != stop_id")
        .selectExpr(
            "*",
            "substr(departure, 2) AS leaves",
            "substr(following.arrival, 2) AS arrives",
        )
        .selectExpr(
            "*", f"{clock_seconds('arrives')} - {clock_seconds('leaves')} AS secs"
        )
        .select(
            *TRIP_KEY,
            *named(
                from_stop_id="stop_id",
                to_stop_id="following.stop_id",
                secs="if(secs >= 0, secs, NULL)",
            ),
        )
    )


def _with_distance(segments: DataFrame, dim_stop: DataFrame) -> DataFrame:
    """Add the great-circle `distance_m`, which is null unless both stops have exactly one valid position."""
    position_sql = (
        "struct(radians(min(stop_lat)) AS lat, radians(min(stop_lon)) AS lon)"
    )
    stop_positions = (
        dim_stop.filter(
            "abs(stop_lat) <= 90 AND abs(stop_lon) <= 180 AND (stop_lat != 0 OR stop_lon != 0)"
        )
        .select(*STOP_KEY, "stop_lat", "stop_lon")
        .distinct()
        .groupBy(*STOP_KEY)
        .agg(*named(place=f"if(count(*) = 1, {position_sql}, NULL)"))
    )
    for stop_col, position_col in (("from_stop_id", "a"), ("to_stop_id", "b")):
        segments = shuffled_join(
            segments,
            stop_positions.toDF("feed_id", stop_col, position_col),
            ["feed_id", stop_col],
            "left",
        )
    haversine_sql = "pow(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2)"
    return segments.selectExpr("*", f"{haversine_sql} AS h").selectExpr(
        "* EXCEPT (a, b, h)",
        f"{2 * EARTH_RADIUS_M} * asin(sqrt(if(h > 1, 1, h))) AS distance_m",
    )


def segment_supply(
    stop_times: DataFrame,
    patterns: DataFrame,
    service_days: DataFrame,
    dim_stop: DataFrame,
    window: Period,
) -> DataFrame:
    """Compute route count, daily departures, running time, distance and speed for each pair of consecutive stops.

    Each trip segment is weighted by the trip's departures in the window. Trips with no departures are excluded.
    """
    trip_routes = materialize(
        shuffled_join(patterns, service_days, SERVICE_KEY, "left", spread_by="trip_id")
        .groupBy(*TRIP_KEY, "route_id")
        .agg(*named(of_route="sum(partidas_dia * (working_days + weekend_days))"))
    )
    trip_route_sets = route_sets.assign_route_sets(
        trip_routes, departures="sum(of_route)"
    )
    active_trips = materialize(trip_route_sets.filter("round(departures, 6) > 0"))
    agg_exprs = named(
        departures="sum(departures)",
        timed="sum(if(secs IS NULL, 0, departures))",
        secs="sum(secs * departures)",
    )
    # The segments are already partitioned by trip, so an unsalted join avoids shuffling them again.
    trip_segments = _build_trip_segments(stop_times).join(
        active_trips.hint("merge"), list(TRIP_KEY)
    )
    segment_route_sets = materialize(
        trip_segments.groupBy(*SEGMENT_KEY, "route_set", "n_routes").agg(*agg_exprs)
    )
    totals = segment_route_sets.groupBy(*SEGMENT_KEY).agg(
        *named(
            n_listed="sum(n_routes)",
            partidas_por_dia=f"sum(departures) / {window.n_days}",
            run_secs="try_divide(sum(secs), sum(timed))",
        )
    )
    # Distinct route sets can overlap only if one of them contains multiple routes.
    candidate_segments = (
        segment_route_sets.filter("n_routes > 1").select(*SEGMENT_KEY).distinct()
    )
    overlap_candidates = materialize(
        shuffled_join(
            segment_route_sets.select(*SEGMENT_KEY, "route_set", "n_routes"),
            candidate_segments,
            SEGMENT_KEY,
        )
    )
    route_counts = route_sets.count_routes(
        overlap_candidates,
        route_sets.get_set_members(trip_routes, active_trips),
        SEGMENT_KEY,
    )
    segment_stats = totals.join(
        route_counts.hint("merge"), list(SEGMENT_KEY), "left"
    ).selectExpr(
        "* EXCEPT (n_linhas, n_listed)", "coalesce(n_linhas, n_listed) AS n_linhas"
    )
    speed_sql = "try_divide(3.6D * distance_m, run_secs) AS speed_kmh"
    segments_with_distance = _with_distance(segment_stats, dim_stop)
    return segments_with_distance.selectExpr(
        *SEGMENT_KEY,
        "n_linhas",
        "partidas_por_dia",
        "run_secs",
        "distance_m",
        speed_sql,
    )
