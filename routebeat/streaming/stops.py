"""Running passage counts per stop, aggregated from a stream of stop times."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from routebeat.functions import literal, named, one_of
from routebeat.models.marts import STOP_KEY
from routebeat.sinks.loads import IncrementalTables
from routebeat.streaming.runner import run_available_now, upsert_writer

PASSAGES_TABLE = "stop_passages"
PASSAGE_SCHEMA = "feed_id bigint, stop_id string, n_passagens bigint, n_untimed bigint, is_listed boolean, stop_name string"
LISTED_STOPS_TABLE = "listed_stops"
LISTED_STOPS_SCHEMA = "feed_id bigint, stop_id string, is_listed boolean, stop_name string, feed_bucket int"
FEED_BUCKET = "int(pmod(feed_id, 16))"


def get_or_create_stop_lookup(stops: DataFrame, lookup_dir: str) -> DataFrame:
    """Return the deduplicated stop name lookup. The first run writes it, partitioned by feed bucket and sorted by feed."""
    partition_columns = {LISTED_STOPS_TABLE: ["feed_bucket"]}
    store = IncrementalTables(
        stops.sparkSession,
        lookup_dir,
        {LISTED_STOPS_TABLE: LISTED_STOPS_SCHEMA},
        partition_by=partition_columns,
    )
    if not store.live_loads():
        listed = stops.groupBy(*STOP_KEY).agg(
            *named(
                is_listed="true", stop_name="min(stop_name)", feed_bucket=FEED_BUCKET
            )
        )
        store.load(
            {
                LISTED_STOPS_TABLE: listed.hint(
                    "rebalance", "feed_bucket"
                ).sortWithinPartitions("feed_bucket", *STOP_KEY)
            }
        )
    return store.read(LISTED_STOPS_TABLE)


def described(listed: DataFrame, changed: DataFrame) -> DataFrame:
    """Enrich the `changed` counts from the `listed` stop lookup, pruned to their feed buckets and feed id range."""
    buckets, min_feed_id, max_feed_id = changed.selectExpr(
        f"collect_set({FEED_BUCKET})", "min(feed_id)", "max(feed_id)"
    ).first()
    pruned_lookup = listed.filter(
        f"{one_of('feed_bucket', buckets)} AND feed_id BETWEEN {literal(min_feed_id)} AND {literal(max_feed_id)}"
    )
    return changed.join(pruned_lookup, list(STOP_KEY), "left").fillna(
        False, ["is_listed"]
    )


def count_passages(
    stop_times: DataFrame, stops: DataFrame, output_dir: str
) -> DataFrame:
    """Upsert each stop's running count, with its name and whether it appears in `stops`; return the stored counts."""
    store = IncrementalTables(
        stops.sparkSession,
        output_dir,
        {PASSAGES_TABLE: PASSAGE_SCHEMA},
        STOP_KEY,
        PASSAGES_TABLE,
    )
    enrich_counts = partial(
        described, get_or_create_stop_lookup(stops, f"{output_dir}/lookup")
    )
    count_exprs = named(
        n_passagens="count(*)",
        n_untimed="count_if(arrival_time IS NULL AND departure_time IS NULL)",
    )
    passage_counts = (
        stop_times.filter("stop_id IS NOT NULL").groupBy(*STOP_KEY).agg(*count_exprs)
    )
    run_available_now(
        output_dir, stop_times=upsert_writer(passage_counts, store, enrich_counts)
    )
    return store.read(PASSAGES_TABLE)
