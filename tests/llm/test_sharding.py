"""Tests for k-d tree sharding."""

import itertools
import random
import zlib
from collections import Counter
from pathlib import Path

import pytest

from routebeat.llm import queries, sharding
from tests.llm.corpora import (
    assert_columns_preserved,
    create_df,
    texts_by_id,
    with_conflicting_columns,
)


def bytes_by_shard(rows):
    totals = Counter()
    for row in rows:
        totals[row.shard] += row["size"]
    return totals


def assert_contiguous_slots(rows):
    counts = Counter(row.shard for row in rows)
    assert sorted((row.shard, row.slot) for row in rows) == sorted(
        (s, n) for s in counts for n in range(counts[s])
    )


@pytest.fixture(scope="module")
def points(spark):
    rng = random.Random(1)
    rows = [
        (i, rng.randint(1, 50), rng.paretovariate(1), rng.choice("aaabc"))
        for i in range(3000)
    ]
    return create_df(spark, rows, "doc_id bigint, size int, x double, source string")


def test_every_document_gets_a_slot(spark, corpus_dir, many_partitions):
    rows = queries.document_shards(spark, corpus_dir).collect()
    texts = texts_by_id(corpus_dir)
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes")
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in rows) == expected
    assert_contiguous_slots(rows)
    totals = bytes_by_shard(rows)
    max_doc_size = max((row["size"] for row in rows), default=0)
    assert set(totals) <= set(range(8))
    assert all(
        abs(totals[shard] - totals.total() / 8) <= max_doc_size for shard in range(8)
    )


def test_splits_at_exact_weighted_median(points):
    tree = sharding.build_tree(points, ["x"], n_shards=2, size="size")
    rows = sharding.with_shard(points, tree).orderBy("x").collect()
    cumulative_sizes = list(itertools.accumulate(row["size"] for row in rows))
    n_lower = 1 + min(
        range(len(rows)),
        key=lambda i: abs(cumulative_sizes[i] - cumulative_sizes[-1] // 2),
    )
    assert [row.shard for row in rows] == [0] * n_lower + [1] * (len(rows) - n_lower)


def test_shards_meet_target_size_despite_skew(points, tmp_path):
    tree = sharding.build_tree(
        points, ["1", "source"], target_bytes=16_000, size="size"
    )
    totals = bytes_by_shard(
        sharding.write_shards(points, tree, str(tmp_path)).collect()
    )
    assert tree.levels[0][0]["axis"] == 1
    assert sorted(totals) == list(range(5))
    assert max(totals.values()) <= min(16_000, min(totals.values()) + 100)
    assert len(list(Path(tmp_path).glob("shards.parquet/shard=*/*.parquet"))) == 5


def test_handles_nulls_extreme_values_and_duplicates(spark):
    values = [None, float("nan"), float("inf"), -float("inf"), 1e308, 0.0, -0.0]
    rows = [(None, None, None)] * 3 + [
        (i, "abc", value) for i, value in enumerate(values)
    ] * 2
    docs = with_conflicting_columns(
        create_df(spark, rows, "doc_id bigint, text string, x double")
    )
    sharded = sharding.with_slot(
        sharding.with_shard(docs, sharding.build_tree(docs, ["x"], n_shards=3))
    ).collect()
    assert len(sharded) == len(rows) and {row.shard for row in sharded} == {0, 1, 2}
    assert len({(row.doc_id, row.shard) for row in sharded}) == len(values) + 1
    assert_contiguous_slots(sharded)
    assert_columns_preserved(sharded)


def test_target_bytes_and_n_shards_are_mutually_exclusive(points):
    with pytest.raises(ValueError):
        sharding.build_tree(points, ["x"], target_bytes=10, n_shards=2)
