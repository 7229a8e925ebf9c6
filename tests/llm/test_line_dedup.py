"""Tests for line-level deduplication and its keep bitmaps."""

import pytest

from routebeat.llm import queries, statements
from routebeat.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from tests.llm.corpora import (
    assert_columns_preserved,
    assert_native,
    create_df,
    get_query_plan,
    run_reference_sql,
    with_conflicting_columns,
)
from tests.support.tables import assert_rows


def test_repeated_lines_match_reference_sql(spark, corpus_dir, many_partitions):
    result_df = queries.repeated_lines(spark, corpus_dir)
    assert_native(result_df)
    assert_rows(result_df, run_reference_sql(statements.REPEATED_LINES_SQL, corpus_dir))


@pytest.mark.parametrize("counters", [1, 3, None])
def test_duplicate_line_is_kept_only_in_first_document(spark, counters):
    first_text = "shared line\nshort one\nshared line\nÉcole du soir"
    rows = [
        (1, first_text),
        (2, " SHARED line\r\nshort one\nécole du soir\nÉCOLE DU SOIR\n"),
        *[(3, "shared line")] * 2,
        (3, "its own long line\nshared line"),
        (None, "its own long line\nwithout an id"),
        (4, None),
    ]
    docs = create_df(spark, rows)
    assert_rows(
        apply_bitmaps(docs, build_keep_bitmaps(docs, counters=counters)),
        [
            (1, first_text, 4, 0),
            (2, "short one\nécole du soir\n", 5, 2),
            *[(3, "", 1, 1)] * 2,
            (3, "its own long line", 2, 1),
            (None, "without an id", 2, 1),
            (4, None, 1, 0),
        ],
    )


def test_sparse_bitmap_stores_only_words_with_dropped_lines(spark):
    dropped_indices = (0, 63, 64, 200, 319)
    lines = [f"this is line {i}" for i in range(400)]
    rows = [(1, "\n".join(lines[i] for i in dropped_indices)), (2, "\n".join(lines))]
    docs = with_conflicting_columns(create_df(spark, rows))
    bitmaps = build_keep_bitmaps(docs)
    assert_native(bitmaps)
    assert "rangepartitioning(line_hash" in get_query_plan(
        bitmaps
    ) and "hashpartitioning(line_hash" not in get_query_plan(bitmaps)
    assert_rows(
        bitmaps.selectExpr("inline(keep_bitmap)"),
        [(0, 2**63 - 2), (1, ~1), (3, ~(1 << 8)), (4, 2**63 - 1)],
    )
    result = apply_bitmaps(docs, bitmaps).orderBy("doc_id").collect()
    assert result[1].text.split("\n") == [
        line for i, line in enumerate(lines) if i not in dropped_indices
    ]
    assert_columns_preserved(result)
