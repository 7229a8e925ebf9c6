"""Tests for the declared data quality checks and the quality gate's pass/fail result."""

from collections import Counter

import pytest

from routebeat.models import Warehouse
from routebeat.quality import gate, queries
from routebeat.quality.suite import MODEL_CHECKS
from tests.support.tables import assert_rows, read_rows, run_reference_sql, write_inputs


def test_suite_declares_68_checks_on_20_models():
    assert Counter(check.kind for check in set(MODEL_CHECKS)) == {
        "unique": 20,
        "not_null": 36,
        "relationships": 12,
    }
    assert len({check.model for check in MODEL_CHECKS}) == 20


def test_failure_counts_match_reference(spark, data_dir):
    model_names = {check.model for check in MODEL_CHECKS}
    models = {name: run_reference_sql(name, data_dir) for name in model_names}
    station_by_feed = {
        feed["feed_id"]: feed["estacao"] for feed in read_rows(data_dir, "feeds")
    }
    for row in models["fct_route_day"]:
        row["estacao"] = station_by_feed.get(row["feed_id"])

    def count_failures(check):
        def get_non_null_keys(model):
            return [
                (row.get(check.scope), row[check.column])
                for row in models[model]
                if row[check.column] is not None
            ]

        if check.kind == "not_null":
            return len(models[check.model]) - len(get_non_null_keys(check.model))
        if check.kind == "unique":
            return sum(
                count > 1 for count in Counter(get_non_null_keys(check.model)).values()
            )
        parent_keys = set(get_non_null_keys(check.parent))
        return sum(key not in parent_keys for key in get_non_null_keys(check.model))

    expected = [
        (check.model, check.column, check.kind, check.parent, count_failures(check))
        for check in MODEL_CHECKS
    ]
    assert_rows(queries.dq_full_suite(spark, data_dir), expected)


def test_gate_allows_same_id_in_different_feeds(spark, tmp_path):
    clean_dir = write_inputs(tmp_path / "in", gtfs_stops=[(1, "S"), (1, "s"), (2, "S")])
    assert gate.run_quality_gate(
        Warehouse.from_folder(spark, clean_dir), f"{tmp_path}/out"
    ).passed


def test_strict_gate_writes_findings_before_raising(spark, tmp_path):
    duplicates_dir = write_inputs(
        tmp_path / "in", gtfs_stops=[(1, "S"), (1, "S"), (2, "S")]
    )
    with pytest.raises(gate.QualityGateError):
        queries.dq_report(spark, duplicates_dir, f"{tmp_path}/out", strict=True)
    findings = [
        row for row in read_rows(tmp_path / "out", "dq_findings") if row["failures"]
    ]
    assert findings == [
        {"feed_id": 1, "subject": "stops", "check_kind": "unique", "failures": 1}
    ]
