"""Tests that every query with a SQL equivalent returns the same schema and rows as that SQL does in DuckDB."""

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from routebeat import statements
from routebeat.jobs import all_jobs
from tests.support.tables import assert_rows, run_sql

JOBS = all_jobs()


def assert_statement_output(spark, input_dir, name):
    actual = JOBS[name](spark, input_dir)
    expected = run_sql(statements.build_statement(name), input_dir)
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_rows(actual, expected.to_pylist())


@pytest.mark.parametrize("name", [name for name in JOBS if name in statements.names()])
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_statement_output(spark, data_dir, name)


@pytest.mark.parametrize("name", ["fct_route_day", "insights_report", "stop_activity"])
def test_main_results_match_on_realistic_data(spark, data_root, name):
    assert_statement_output(spark, str(data_root / "sf0.01"), name)
