"""Tests that row assertions detect mismatches and the synthetic dirty data covers every outcome other tests need."""

import pytest

from tests.support import by_hand, dirty
from tests.support.tables import assert_rows, run_reference_sql, write_inputs


@pytest.mark.parametrize(
    "expected", [[], [(1, 0.5)] * 2, [(2, 0.5)], [(1, 0.500001)], [(1, None)], [(1,)]]
)
def test_assert_rows_fails_on_any_mismatch(spark, expected):
    with pytest.raises(AssertionError):
        assert_rows(spark.sql("VALUES (1, 0.5D)"), expected)


def test_dirty_tables_cover_all_outcomes(tmp_path):
    folder = write_inputs(tmp_path, **dirty.tables(1))
    table_statuses = {
        status
        for archive in by_hand.archives(folder)
        for status, _, _ in archive["tables"].values()
    }
    file_statuses = {file["status"] for file in by_hand.station_files(folder)}
    assert table_statuses == {
        "ok",
        "bad_archive",
        "missing_file",
        "bad_text",
        "missing_columns",
    }
    assert file_statuses == {"ok", "unreadable", "no_header", "missing_columns"}
    assert {
        row["status"] for row in run_reference_sql("population_payload_check", folder)
    } == {"ok", "unreadable", "no_rows"}
    assert (
        len(
            {
                row["check_kind"]
                for row in run_reference_sql("dq_report", folder)
                if row["failures"]
            }
        )
        == 4
    )
    ingested = {
        **by_hand.edition_tables(folder),
        "weather_hours": by_hand.ingested_readings(folder),
    }
    for tables in ({}, ingested):
        assert {
            row["published"]
            for row in run_reference_sql("build_warehouse", folder, **tables)
        } == {True, False}
