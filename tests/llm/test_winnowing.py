"""Tests for winnowing against a reference implementation."""

import functools
import operator

import pytest
import xxhash

from routebeat.llm.winnowing import (
    Winnowing,
    format_fingerprint,
    compare_texts,
    find_shared_passages,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    assert_native,
    create_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support.tables import assert_rows

SPARK_SEED = 42


def reference_fingerprint(tokens, method):
    """Hash each n-gram from scratch and select the rightmost minimum in each window."""

    def hash_ngram(ngram):
        values = [
            xxhash.xxh64_intdigest(token, SPARK_SEED) << shift
            for shift, token in enumerate(reversed(ngram))
        ]
        bits = functools.reduce(
            operator.xor, (value % 2**64 | value >> 64 for value in values)
        )
        return bits - (bits >> 63 << 64)

    hashes = [
        hash_ngram(tokens[i : i + method.gram])
        for i in range(max(len(tokens) - method.gram, 0) + 1)
        if tokens
    ]
    windows = (
        range(len(hashes))[i : i + method.window]
        for i in range(max(len(hashes) - method.window, 0) + 1)
    )
    return [
        (i, hashes[i])
        for i in sorted(
            {min(reversed(w), key=hashes.__getitem__) for w in windows if w}
        )
    ]


@pytest.mark.parametrize(
    "method", [Winnowing(), Winnowing(1, 1), Winnowing(2, 7), Winnowing(20, 4)]
)
def test_fingerprints_match_reference(spark, method):
    texts = [
        *EDGE_CASE_TEXTS,
        "tie " * 40,
        "a b c " * 30,
        generate_prose(0, 20_000),
        *(generate_prose(size, size) for size in range(40)),
    ]
    result_df = compare_texts(create_df(spark, enumerate(texts)), method=method)
    assert_native(result_df)
    for row in result_df.collect():
        assert list(map(tuple, row.fingerprint)) == reference_fingerprint(
            (row.text or "").lower().encode().split(), method
        )


def test_supports_character_tokens(spark):
    method = Winnowing(3, 4, r"\S")
    text = "日本語の文章 には🙂空白がありません"
    (row,) = compare_texts(create_df(spark, [(1, text)]), method=method).collect()
    assert list(map(tuple, row.fingerprint)) == reference_fingerprint(
        [c.encode() for c in text if c != " "], method
    )


def test_detects_passages_at_guarantee_threshold(spark):
    passage = generate_prose("passage", Winnowing().guarantee)
    texts = {
        i: f"{generate_prose(i, i)} {passage} {generate_prose(-i - 100, 30)}".split()
        for i in range(40)
    }
    rows = [(i, " ".join(words)) for i, words in texts.items()]
    matches = find_shared_passages(
        create_df(
            spark,
            [
                *rows,
                rows[0],
                (None, passage),
                (50, None),
                (51, generate_prose(51, 90, "bb")),
            ],
        )
    )
    matches = matches.collect()
    assert {match.doc_id for match in matches if match.first_id == 0} == set(
        range(1, 40)
    )
    for doc_id, position, first_id, first_position in matches:
        assert (
            texts[doc_id][position : position + 5]
            == texts[first_id][first_position : first_position + 5]
        )


def test_similarity_ranges_from_disjoint_to_identical(spark):
    text = generate_prose(1, 400)
    half = generate_prose(1, 200)
    pairs = [
        (1, text, text.upper()),
        (2, text, generate_prose(2, 400)),
        (3, None, ""),
        (4, text, None),
        (5, text, half),
    ]
    docs = with_conflicting_columns(
        create_df(spark, pairs, "doc_id int, text string, other string")
    )
    rows = compare_texts(docs, ["other"]).orderBy("doc_id").collect()
    assert [row.near_other for row in rows] == [1, 0, 1, 0, pytest.approx(0.5, abs=0.1)]
    assert_columns_preserved(rows)


def test_formats_fingerprint_as_string(spark):
    fingerprint_sql = "array(named_struct('position', 0, 'hash', 255L), named_struct('position', 9, 'hash', -1L))"
    assert_rows(
        spark.sql(f"SELECT {format_fingerprint(fingerprint_sql)}"),
        [("0:FF,9:FFFFFFFFFFFFFFFF",)],
    )


def test_handles_empty_input(spark):
    assert (
        compare_texts(create_df(spark, [])).isEmpty()
        and find_shared_passages(create_df(spark, [])).isEmpty()
    )
