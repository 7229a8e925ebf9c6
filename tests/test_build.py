"""Tests for the warehouse build and the nightly refresh."""

from collections import Counter

import pytest

from routebeat.analytics.queries import stop_activity
from routebeat.demand import registry
from routebeat.demand.boosting import TreeSettings
from routebeat.demand.features import CUT_DATE
from routebeat.models import Warehouse, supply
from routebeat.models.warehouse import BUILDS, FEED_TABLES, SHARED_TABLES
from routebeat.plans import build, nightly, queries
from routebeat.quality.metric import MetricError
from routebeat.sinks import versions
from routebeat.sources.schemas import TABLE_SCHEMAS
from routebeat.sources.tables import MissingTableError, read_table
from tests.support import by_hand
from tests.support.tables import (
    assert_rows,
    append_input_file,
    read_rows,
    run_reference_sql,
)


def test_valid_feeds_are_published_and_preserved_after_failed_rebuild(
    spark, data_dir, empty_dir, tmp_path, monkeypatch
):
    def raise_disk_full(*args):
        raise OSError("disk full")

    published_by_feed = {
        row.feed_id: row.published
        for row in queries.build_warehouse(spark, data_dir, str(tmp_path)).collect()
    }
    with monkeypatch.context() as patched, pytest.raises(OSError, match="disk full"):
        patched.setattr(build, "write_monthly_table", raise_disk_full)
        queries.build_warehouse(spark, empty_dir, str(tmp_path))
    for name in (*FEED_TABLES, *SHARED_TABLES):
        expected = [
            row
            for row in run_reference_sql(name, data_dir)
            if name in SHARED_TABLES or published_by_feed[row["feed_id"]]
        ]
        assert_rows(
            getattr(Warehouse.from_folder(spark, str(tmp_path)), name), expected
        )
    findings = read_rows(
        versions.get_latest_version_path(spark, f"{tmp_path}/{BUILDS}"), "dq_findings"
    )
    feeds_with_failures = {row["feed_id"] for row in findings if row["failures"]}
    assert {
        feed_id for feed_id, published in published_by_feed.items() if not published
    } <= feeds_with_failures

    queries.build_warehouse(spark, empty_dir, str(tmp_path))
    assert Warehouse.from_folder(spark, str(tmp_path)).fct_route_day.isEmpty()
    assert len(versions.obsolete_paths(spark, f"{tmp_path}/{BUILDS}")) == 2


def test_missing_raw_table_fails_build_before_writing(spark, tmp_path):
    for name in set(TABLE_SCHEMAS) - {"population_payloads"}:
        append_input_file(tmp_path / "in", name, [])
    with pytest.raises(MissingTableError, match="population_payloads"):
        queries.build_warehouse(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_failed_metric_check_blocks_publishing(spark, empty_dir, tmp_path, monkeypatch):
    def double_count_departures(
        trips, frequencies, original_fn=supply.pattern_departures
    ):
        return original_fn(trips, frequencies.union(frequencies))

    monkeypatch.setattr(supply, "pattern_departures", double_count_departures)
    with pytest.raises(MetricError):
        queries.build_warehouse(spark, empty_dir, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_nightly_refresh_builds_and_trains_on_ingested_data(spark, data_dir, tmp_path):
    ingested = {
        **by_hand.edition_tables(data_dir),
        "weather_hours": by_hand.ingested_readings(data_dir),
    }
    build_results = {
        row["feed_id"]: row
        for row in run_reference_sql("build_warehouse", data_dir, **ingested)
    }
    published = {feed_id for feed_id, row in build_results.items() if row["published"]}
    rainy_day_counts = Counter(
        row["feed_id"]
        for row in run_reference_sql("mart_supply_daily", data_dir, **ingested)
        if row["choveu"]
    )
    fact_rows = [
        row
        for row in run_reference_sql("fct_route_day", data_dir, **ingested)
        if row["feed_id"] in published
    ]
    validation_counts = Counter(
        row["feed_id"] for row in fact_rows if row["data"] >= CUT_DATE
    )
    empty_result = {
        "n_failures": 0,
        "published": True,
        "n_fact_rows": 0,
        "total_viagens": 0,
    }
    expected = [
        {
            **archive,
            **build_results.get(feed_id, empty_result),
            "n_rainy_days": rainy_day_counts[feed_id] * (feed_id in published),
            "n_valid": validation_counts[feed_id],
        }
        for feed_id, archive in by_hand.editions(data_dir).items()
    ]

    summary = queries.nightly_refresh(
        spark, data_dir, str(tmp_path), settings=TreeSettings(n_trees=2)
    )

    assert_rows(summary.drop("model_mae"), expected)
    assert all(
        (row.model_mae is None) == (row.n_valid == 0) for row in summary.collect()
    )
    assert len(read_rows(tmp_path, "raw_counts")) == 8
    if fact_rows:
        assert (
            registry.load_model(spark, f"{tmp_path}/demand").metadata["n_train"]
            == len(fact_rows) - validation_counts.total()
        )
