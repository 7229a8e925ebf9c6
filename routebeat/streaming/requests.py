"""Streaming scoring of what-if requests."""

from __future__ import annotations

from pyspark.sql import DataFrame

from routebeat.demand import scenarios
from routebeat.demand.registry import SavedModel
from routebeat.functions import literal
from routebeat.sinks.loads import IncrementalTables
from routebeat.streaming.runner import run_available_now, foreach_batch_writer

RESPONSES_TABLE = "scenario_answers"
RESPONSE_SCHEMA = "scenario_id bigint, feed_id bigint, route_id string, n_viagens double, demanda double"


def process_requests(
    requests: DataFrame, routes: DataFrame, model: SavedModel | None, output_dir: str
) -> DataFrame:
    """Score each request exactly once, however late it is redelivered, and return all stored responses.

    Requests are deduplicated against the stored responses, so no streaming state grows with the number of requests.
    """
    store = IncrementalTables(
        routes.sparkSession, output_dir, {RESPONSES_TABLE: RESPONSE_SCHEMA}
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_requests = batch_df.dropDuplicates(["scenario_id"])
        if store.live_loads():
            min_id, max_id = batch_df.selectExpr(
                "min(scenario_id)", "max(scenario_id)"
            ).first()
            existing_responses = store.read(RESPONSES_TABLE).filter(
                f"scenario_id BETWEEN {literal(min_id)} AND {literal(max_id)}"
            )
            new_requests = new_requests.join(
                existing_responses, "scenario_id", "left_anti"
            )
        store.load(
            {RESPONSES_TABLE: scenarios.predict_requests(new_requests, routes, model)},
            batch_id,
        )

    run_available_now(output_dir, requests=foreach_batch_writer(requests, score_batch))
    return store.read(RESPONSES_TABLE)
