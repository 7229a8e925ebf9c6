"""Tests for near-duplicate detection, checked against brute-force pairwise comparison."""

import itertools
import random
from collections import defaultdict
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from routebeat.llm import near_dedup, queries, statements
from routebeat.llm.linking import link_within_groups
from routebeat.llm.rare_shingles import rare_shingle_groups
from routebeat.llm.sketches import SimilaritySettings, Sketcher
from tests.llm.corpora import (
    assert_columns_preserved,
    create_df,
    generate_prose,
    run_reference_sql,
    with_conflicting_columns,
)
from tests.support.tables import assert_rows


def reference_components(nodes, edges):
    roots = {node: node for node in nodes}
    for edge in edges:
        min_root, max_root = sorted(roots[node] for node in edge)
        roots = {
            node: min_root if root == max_root else root for node, root in roots.items()
        }
    return roots


def brute_force_dedup(texts, similarity):
    def build_shingles(text):
        words = text.encode().lower().split()
        size = similarity.shingle_words
        return {
            tuple(words[start : start + size])
            for start in range(max(len(words) - size, 0) + 1)
            if words
        }

    def meets_jaccard_threshold(left, right):
        return left and 100 * len(left & right) >= similarity.percent * len(
            left | right
        )

    shingles = {doc_id: build_shingles(text) for doc_id, text in texts.items()}
    roots = reference_components(
        shingles,
        [
            (a, b)
            for a, b in itertools.combinations(shingles, 2)
            if meets_jaccard_threshold(shingles[a], shingles[b])
        ],
    )
    return [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


def numbered_words(numbers):
    return " ".join(f"w{number}" for number in numbers)


def test_near_duplicates_match_reference_sql(spark, corpus_dir):
    assert_rows(
        queries.near_copies(spark, corpus_dir),
        run_reference_sql(statements.NEAR_DUPLICATES_SQL, corpus_dir),
    )


def test_groups_exceeding_block_size_match_brute_force(spark):
    rng, texts = random.Random(1), []
    for i in range(120):
        words = generate_prose(i % 2, 90).split()
        for position in rng.sample(range(90), rng.choice([0, 1, 2, 2, 3])):
            words[position] = rng.choice("xy")
        texts.append(" ".join(words))
    texts += [numbered_words(range(start, start + 80)) for start in range(0, 200, 7)]
    texts = dict(zip(rng.sample(range(1000), len(texts)), texts))
    result_df = near_dedup.label_near_duplicates(
        create_df(spark, texts.items()), block_nodes=6
    )
    assert_rows(result_df, brute_force_dedup(texts, SimilaritySettings()))


def test_documents_sharing_boilerplate_are_regrouped_and_match_brute_force(spark):
    rng = random.Random(2)
    similarity = SimilaritySettings(1, 85)
    content_words = [
        range(100 * i, 100 * i + rng.choice([9, 25, 30, 30])) for i in range(1, 300)
    ]
    content_words += [
        words[rng.randint(1, 19) :] for words in content_words[:60] if len(words) == 30
    ]
    texts = {
        doc_id: numbered_words([*range(80), *words])
        for doc_id, words in enumerate(content_words)
    }
    with mock.patch.object(
        near_dedup, "rare_shingle_groups", wraps=rare_shingle_groups
    ) as regroup_spy:
        result_df = near_dedup.label_near_duplicates(
            create_df(spark, texts.items()), similarity, block_nodes=2
        )
    assert regroup_spy.call_count == 2
    expected = brute_force_dedup(texts, similarity)
    assert 10 < sum(not is_kept for *_, is_kept in expected) < 60
    assert_rows(result_df, expected)


def test_rare_shingles_group_pairs_at_threshold_and_ignore_boilerplate(spark):
    base_docs = [
        (doc_id, [*range(70), *range(100 * doc_id, 100 * doc_id + 30)])
        for doc_id in range(1, 50)
    ]
    at_threshold = (50, base_docs[0][1][:85])
    below_threshold = (51, base_docs[1][1][:84])
    rows = [
        *base_docs,
        base_docs[2],
        at_threshold,
        below_threshold,
        (4, base_docs[4][1][:99]),
        (52, []),
    ]
    texts = create_df(
        spark,
        [(doc_id, numbered_words(words).encode()) for doc_id, words in rows],
        "node bigint, payload binary",
    )
    groups = defaultdict(set)
    for group, node in rare_shingle_groups(texts, SimilaritySettings(1, 85)).collect():
        groups[group].add(node)
    assert sorted(map(sorted, groups.values())) == [[1, 50], [4, 5]]


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        numbered_words(numbers)
        for numbers in (range(100), range(85), range(200, 300), range(200, 284))
    ]
    result_df = near_dedup.label_near_duplicates(
        create_df(spark, enumerate(texts)), SimilaritySettings(1, 85)
    )
    assert_rows(
        result_df,
        [(0, 100, 0, True), (1, 85, 0, False), (2, 100, 2, True), (3, 84, 3, True)],
    )


def test_edge_count_is_linear_for_large_group_of_similar_nodes(spark):
    def match_pairs(payloads):
        values = np.array(list(map(int, payloads)))
        return abs(values[:, None] - values) <= 1

    values = [0] * 3000 + [1, 2, 3, 4, 10, 11, 20]
    members = create_df(spark, enumerate(values), "node bigint, value int").selectExpr(
        "1L AS group", "node", "1L AS weight", "binary(string(value)) AS payload"
    )
    edges = link_within_groups(
        members.drop("payload"), members.select("node", "payload"), match_pairs, 200
    ).collect()
    assert len(edges) < 3 * len(values)
    assert set(reference_components(range(len(values)), set(edges)).values()) == {
        0,
        3004,
        3006,
    }


def test_odd_sketch_estimates_are_accurate_at_high_similarity():
    sketcher = Sketcher(SimilaritySettings(1, 85))
    estimates = []
    for start in range(0, 100_000, 1000):
        texts = [
            numbered_words(range(start + offset, start + offset + 380)).encode()
            for offset in (0, 20, 190)
        ]
        sketches = sketcher.summarize(pa.array(texts)).field("sketch").to_pylist()
        assert sketcher.verify(sketches)[0].tolist() == [True, True, False]
        estimates.append(sketcher.estimate(sketches)[0, 1])
    assert (
        np.mean(estimates) == pytest.approx(0.9, abs=0.01) and np.std(estimates) < 0.025
    )


def test_drop_near_duplicates_preserves_columns_repeated_rows_blank_texts_and_null_ids(
    spark,
):
    text = generate_prose(1, 100)
    rows = [
        (2, text),
        (2, text),
        (3, text + " more"),
        (3, text + " more"),
        (None, text),
        (4, None),
        (5, " "),
        (6, "x"),
    ]
    deduplicated_rows = (
        near_dedup.drop_near_duplicates(
            with_conflicting_columns(create_df(spark, rows))
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.doc_id for row in deduplicated_rows] == [None, 2, 2, 4, 5, 6]
    assert_columns_preserved(deduplicated_rows)
