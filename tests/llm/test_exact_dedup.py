"""Tests for exact deduplication and heavy-hitter handling."""

from collections import Counter

import pytest

from routebeat.llm import exact_dedup, queries, statements
from routebeat.llm.hot_keys import find_heavy_hitters
from tests.llm.corpora import (
    assert_columns_preserved,
    assert_native,
    create_df,
    sha256,
    run_reference_sql,
    with_conflicting_columns,
)
from tests.support.tables import assert_rows


def test_exact_duplicates_match_reference_sql(spark, corpus_dir):
    result_df = queries.exact_copies(spark, corpus_dir)
    assert_native(result_df)
    assert_rows(
        result_df, run_reference_sql(statements.EXACT_DUPLICATES_SQL, corpus_dir)
    )


@pytest.mark.parametrize("counters", [2, 4, None])
def test_normalization_only_collapses_whitespace(spark, counters):
    rows = [
        (5, "a b"),
        (3, "a \t\nb"),
        (3, "a \t\nb"),
        (None, "a\x0bb"),
        (4, "a b "),
        (6, "A b"),
        (9, None),
        (8, ""),
    ]
    assert_rows(
        exact_dedup.label_exact_duplicates(
            create_df(spark, [*rows, (None, "a b")]), counters
        ),
        [
            *[(3, 3, 4, True, sha256("a b"))] * 2,
            (5, 3, 4, False, sha256("a b")),
            (None, 3, 4, False, sha256("a b")),
            (4, 4, 1, True, sha256("a b ")),
            (6, 6, 1, True, sha256("A b")),
            (8, 8, 2, True, sha256("")),
            (9, 8, 2, False, sha256("")),
            (None, None, 1, True, sha256("a b")),
        ],
    )


def test_only_ascii_whitespace_is_normalized(spark):
    rows = [(code_point, f"a{chr(code_point) * 2}b") for code_point in range(0x3001)]
    duplicates_df = (
        exact_dedup.label_exact_duplicates(create_df(spark, rows))
        .filter("group_size > 1")
        .select("doc_id", "keep_id")
    )
    assert_rows(duplicates_df, [(ord(char), ord("\t")) for char in " \t\n\x0b\x0c\r"])


def test_heavy_hitters_match_keys_above_frequency_threshold(spark):
    keys = [i % 3 if i % 2 else 7 if i % 50 == 0 else i for i in range(6000)]
    expected = [
        (key, count) for key, count in Counter(keys).items() if count > len(keys) / 20
    ]
    assert len(expected) == 3
    assert_rows(
        find_heavy_hitters(create_df(spark, zip(keys), "key int"), "key", counters=20),
        expected,
    )


@pytest.mark.parametrize("counters", [4, None])
def test_drop_exact_duplicates_keeps_one_row_per_text(spark, counters):
    rows = [
        (doc_id, "hot  text" if doc_id % 3 == 1 else f"text {doc_id // 2}")
        for doc_id in range(300)
    ]
    rows += [rows[0], rows[1], (None, "hot text"), (None, None), (None, "")]
    deduplicated_rows = exact_dedup.drop_exact_duplicates(
        with_conflicting_columns(create_df(spark, rows)), counters
    ).collect()
    min_id_by_text = {text: doc_id for doc_id, text in reversed(rows[:300])}
    assert Counter(row.doc_id for row in deduplicated_rows) == Counter(
        [*min_id_by_text.values(), None]
    )
    assert_columns_preserved(deduplicated_rows)
