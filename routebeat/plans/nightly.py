"""The end-to-end nightly pipeline: ingestion, warehouse build and model training."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from routebeat.demand import features, training
from routebeat.demand.boosting import DEFAULT_TREES, TreeSettings
from routebeat.demand.registry import SavedModel
from routebeat.demand.scores import ERROR_METRICS
from routebeat.functions import named
from routebeat.models import Warehouse
from routebeat.operators.unions import union_all
from routebeat.period import DEFAULT_WINDOW, Period
from routebeat.plans import build, ingestion
from routebeat.sinks.tables import write_table

logger = logging.getLogger(__name__)

# Delay in seconds before each retry, by stage. Every stage is safe to retry.
RETRY_WAITS = {"ingestion": (10, 10, 10), "build": (5, 5), "training": (0,)}


@dataclass(frozen=True)
class NightlyRun:
    """Output of a nightly run: raw table row counts, a per-feed summary, and the model if one could be trained."""

    raw_counts: DataFrame
    feeds: DataFrame
    model: SavedModel | None


def _run_with_retries[T](
    stage: str, action: Callable[[], T], delays: Sequence[float]
) -> T:
    for delay in delays:
        try:
            return action()
        except Exception:
            logger.exception("The %s failed; trying again in %s s", stage, delay)
            time.sleep(delay)
    return action()


def _feed_summary(
    feed_versions_df: DataFrame, build_result: build.Build, predictions_df: DataFrame
) -> DataFrame:
    dfs = [
        feed_versions_df.select("feed_id", "archive_id"),
        build_result.verdicts,
        build_result.tables["fct_route_day"].select("feed_id", "n_viagens"),
        build_result.tables["mart_supply_daily"].select("feed_id", "choveu"),
        predictions_df.select("feed_id", features.TARGET, "prediction"),
    ]
    aggregations = named(
        archive_id="max(archive_id)",
        n_failures="coalesce(max(n_failures), 0)",
        published="coalesce(max(published), true)",
        n_fact_rows="count(n_viagens)",
        total_viagens="coalesce(sum(n_viagens), 0)",
        n_rainy_days="count_if(choveu)",
        n_valid=f"count({features.TARGET})",
        model_mae=ERROR_METRICS["mae"],
    )
    return union_all(dfs).groupBy("feed_id").agg(*aggregations)


def run_nightly(
    downloads: Mapping[str, DataFrame],
    feeds_df: DataFrame,
    folder: str,
    window: Period = DEFAULT_WINDOW,
    cut_date: date = features.CUT_DATE,
    settings: TreeSettings = DEFAULT_TREES,
    retry_waits: Mapping[str, Sequence[float]] = RETRY_WAITS,
) -> NightlyRun:
    """Run the pipeline, writing to `raw`, `warehouse` and `demand` under `folder`. Train on published feeds only.

    Each stage starts after the previous one succeeds. If a stage exhausts its retries, its error aborts the run.
    """

    def run_stage[T](name: str, action: Callable[[], T]) -> T:
        logger.info("Starting the %s", name)
        return _run_with_retries(name, action, retry_waits[name])

    raw = run_stage(
        "ingestion",
        lambda: ingestion.ingest_all(downloads, f"{folder}/raw", window, feeds_df),
    )
    tables = {**raw.tables, "feeds": feeds_df}
    build_result = run_stage(
        "build",
        lambda: build.build(
            Warehouse.from_tables(tables, window), f"{folder}/warehouse"
        ),
    )

    def train() -> tuple[DataFrame, SavedModel | None]:
        days_df = features.materialize_labelled_days(
            build_result.published, settings.seed
        )
        return (
            days_df,
            training.train_and_compare(days_df, f"{folder}/demand", settings, cut_date)[
                0
            ],
        )

    labelled_df, model = run_stage("training", train)
    _, val_df = features.split(labelled_df, cut_date)
    predictions_df = (
        model.predict(val_df)
        if model
        else val_df.selectExpr("*", "double(NULL) AS prediction")
    )
    raw_counts_df = write_table(
        ingestion.origin_counts(raw.tables), folder, "raw_counts"
    )
    summary_df = write_table(
        _feed_summary(raw.editions, build_result, predictions_df),
        folder,
        "feed_summary",
    )
    logger.info(
        "Raw rows: %s", {row.table_name: row.n_rows for row in raw_counts_df.collect()}
    )
    logger.info(
        "Model: %s",
        model.path if model else "none, as no published feed has training days",
    )
    return NightlyRun(raw_counts_df, summary_df, model)
