"""Tests that skew-aware operators match their built-in Spark equivalents."""

import random

import pytest

from routebeat.operators.joins import (
    TASK_COLUMN,
    grouped_join,
    lookup_join,
    find_oversized_groups,
)
from routebeat.operators.ordering import over, top_per_group, with_lead, with_rank
from routebeat.operators.unions import union_all
from tests.support.tables import assert_rows, configured


@pytest.fixture
def many_partitions(spark):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(1)
    rows = [(rng.choice([1, 1, 1, 1, 2, 3]), rng.randrange(40), i) for i in range(1800)]
    return spark.createDataFrame(rows, "key int, value int, no int")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_builtin_join(spark, skewed, how):
    lookup = spark.sql(
        "VALUES (1, 'a'), (1, 'b'), (2, 'c'), (NULL, 'd') AS t(key, name)"
    )
    assert_rows(
        lookup_join(skewed, lookup, ["key"], how, spread_by="no"),
        skewed.join(lookup, "key", how).collect(),
    )


def test_skewed_partition_is_split_when_joined_to_aggregate(spark, capsys):
    df = spark.range(0, 30_000, numPartitions=6).selectExpr(
        "if(id % 100 = 0, id, 7) AS key", "md5(string(id)) AS text"
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with configured(spark, settings):
        joined_df = lookup_join(df, df.groupBy("key").count(), ["key"], "left")
        assert len(joined_df.collect()) == 30_000
        joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_grouped_join_matches_builtin_join(spark, skewed):
    df = skewed.union(spark.sql("VALUES (NULL, 1, 0), (1, NULL, 0)"))
    lookup = spark.sql(
        "VALUES (1, 1), (1, 1), (2, 5), (9, 1), (NULL, 1), (1, NULL) AS t(key, value)"
    )
    join_keys = ["key", "value"]
    assert_rows(
        grouped_join(df, lookup, join_keys, "key").drop(TASK_COLUMN),
        df.join(lookup, join_keys).collect(),
    )


@pytest.mark.parametrize("scale", [1, 1_000_000])
def test_oversized_groups_are_detected_by_relative_size(spark, scale):
    sizes_df = spark.range(100).selectExpr(
        "id", f"{scale}L * if(id = 7, 25, 1) AS size"
    )
    assert find_oversized_groups(sizes_df, "id", "size") == [7]
    assert find_oversized_groups(sizes_df.limit(0), "id", "size") == []


@pytest.mark.parametrize("limit", [3, 1100])
def test_top_per_group_matches_row_number_filter(skewed, limit):
    order = ["value DESC", "no"]
    expected_df = skewed.selectExpr(
        "*", f"row_number() {over(['key'], order)} AS place"
    ).filter(f"place <= {limit}")
    assert_rows(top_per_group(skewed, ["key"], order, limit), expected_df.collect())


@pytest.mark.parametrize("max_group_rows", [0, 1000, 10_000])
def test_rank_continues_across_partitions(
    skewed, many_partitions, monkeypatch, max_group_rows
):
    monkeypatch.setattr("routebeat.operators.ordering.MAX_GROUP_ROWS", max_group_rows)
    expected_df = skewed.selectExpr("*", f"rank() {over(['key'], ['value'])}")
    assert_rows(with_rank(skewed, ["key"], ["value"], "place"), expected_df.collect())


@pytest.mark.parametrize("max_group_rows", [0, 10])
def test_rank_counts_duplicates_and_nulls_but_drops_null_rows(
    spark, monkeypatch, max_group_rows
):
    monkeypatch.setattr("routebeat.operators.ordering.MAX_GROUP_ROWS", max_group_rows)
    df = spark.sql(
        "VALUES (1, NULL), (1, 5), (1, 5), (1, 6), (NULL, 1) AS t(key, value)"
    )
    assert_rows(
        with_rank(df, ["key"], ["value"], "place"), [(1, 5, 2), (1, 5, 2), (1, 6, 4)]
    )
    assert_rows(with_rank(df.limit(0), ["key"], ["value"], "place"), [])


def test_lead_crosses_partition_boundaries(skewed, many_partitions):
    expected_df = skewed.selectExpr("*", f"lead(value) {over(['key'], ['no'])}")
    assert_rows(
        with_lead(skewed, ["key"], ["no"], "value", "following"), expected_df.collect()
    )


@pytest.mark.parametrize("max_group_rows", [0, 1000, 10_000])
def test_lead_deduplicates_rows_for_any_group_size(
    skewed, many_partitions, monkeypatch, max_group_rows
):
    monkeypatch.setattr("routebeat.operators.ordering.MAX_GROUP_ROWS", max_group_rows)
    expected_df = skewed.selectExpr("*", f"lead(value) {over(['key'], ['no'])}")
    assert_rows(
        with_lead(skewed.union(skewed), ["key"], ["no"], "value", "following"),
        expected_df.collect(),
    )


def test_union_all_rejects_empty_list():
    with pytest.raises(ValueError):
        union_all([])
