"""Tests for source mixing by Poisson replication."""

import itertools
import math
from collections import Counter

import pytest

from routebeat import cli
from routebeat.llm import queries
from routebeat.llm.__main__ import PARSER
from routebeat.llm.mixing import poisson_quantile, compute_sampling_rates, replicate
from tests.llm.corpora import (
    assert_columns_preserved,
    assert_native,
    create_df,
    texts_by_id,
    with_conflicting_columns,
)
from tests.support.tables import assert_rows, read_rows

SCHEMA = "doc_id bigint, text string, source string"


@pytest.fixture(scope="module")
def skewed(spark):
    sources = ["hot"] * 6000 + ["rare"] * 500 + [None] * 1000 + ["unwanted"] * 500
    return create_df(
        spark,
        [(doc_id, "abc", source) for doc_id, source in enumerate(sources)],
        SCHEMA,
    )


def test_poisson_quantile_inverts_cdf(spark):
    def reference_quantile(rate, probability):
        pmf = (
            math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
            for count in itertools.count()
        )
        return next(
            count
            for count, cdf in enumerate(itertools.accumulate(pmf))
            if cdf >= probability
        )

    cases = list(
        itertools.product(
            [0.0, 0.01, 1.0, 7.5, 2000.0], [1e-9, 0.2, 0.5, 0.97, 1 - 1e-9]
        )
    )
    result_df = create_df(spark, cases, "rate double, chance double").selectExpr(
        "*", poisson_quantile("rate", "chance")
    )
    assert {tuple(row) for row in result_df.collect()} == {
        (*case, case[0] and reference_quantile(*case)) for case in cases
    }


def test_sampling_rates_match_hand_computed_values(spark):
    docs = create_df(
        spark, [(1, "é" * 4, "a"), (2, None, None), (3, "ab", None)], SCHEMA
    )
    assert_rows(
        compute_sampling_rates(docs), [("a", 9, 0.6, 0.6 * 13 / 9), (None, 4, 0.4, 1.3)]
    )
    doc_count_rates = compute_sampling_rates(
        docs, {"a": 1, "absent": 5}, epochs=2, size="1"
    )
    assert_rows(doc_count_rates, [("a", 1, 1.0, 6.0), (None, 2, 0.0, 0.0)])
    with pytest.raises(ValueError):
        compute_sampling_rates(docs, {"a": -1})


def test_mix_is_shuffled_and_matches_target_weights(skewed, many_partitions):
    weights = {"hot": 0.25, "rare": 0.5, None: 0.25}
    mixed_rows = replicate(skewed, compute_sampling_rates(skewed, weights)).collect()
    assert len(mixed_rows) == pytest.approx(8000, rel=0.04)
    assert [row.shuffle_key for row in mixed_rows] == sorted(
        row.shuffle_key for row in mixed_rows
    )
    for segment in (mixed_rows[:2000], mixed_rows[-2000:]):
        proportions = {
            source: count / len(segment)
            for source, count in Counter(row.source for row in segment).items()
        }
        assert proportions == pytest.approx(weights, abs=0.04)
    copy_counts = Counter(row.doc_id for row in mixed_rows)
    assert {(row.doc_id, row.copy_no) for row in mixed_rows} == {
        (doc_id, copy_no)
        for doc_id in copy_counts
        for copy_no in range(copy_counts[doc_id])
    }


def test_mix_depends_on_seed_but_not_partitioning(skewed):
    rates = compute_sampling_rates(skewed)
    baseline_rows = replicate(skewed, rates).collect()
    assert (
        baseline_rows
        == replicate(skewed.repartition(5), rates).collect()
        != replicate(skewed, rates, seed=1).collect()
    )


def test_duplicate_rows_get_same_copy_count_and_preserve_columns(spark):
    docs = with_conflicting_columns(
        create_df(spark, [(None, None, None), (1, "x", "a")] * 2, SCHEMA)
    )
    mixed_rows = replicate(docs, compute_sampling_rates(docs, epochs=20)).collect()
    assert set(Counter((row.doc_id, row.copy_no) for row in mixed_rows).values()) == {2}
    assert {row.doc_id for row in mixed_rows} == {None, 1}
    assert_columns_preserved(mixed_rows)


def test_source_mix_preserves_document_text(spark, corpus_dir):
    mixed_df = queries.source_mix(spark, corpus_dir)
    texts = texts_by_id(corpus_dir)
    assert_native(mixed_df)
    rows = mixed_df.collect()
    assert bool(rows) == bool(texts) and all(
        (row.text or "") == texts[row.doc_id] for row in rows
    )


def test_cli_accepts_source_weights(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda local_cores, settings: spark)
    cli.main(
        ["source_mix", odd_dir, "--weights", '{"books": 1}', "--save", str(tmp_path)],
        PARSER,
    )
    assert {row["source"] for row in read_rows(tmp_path, "source_mix")} == {"books"}
