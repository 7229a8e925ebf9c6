"""End-to-end and per-stage tests for the corpus pipeline."""

from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from routebeat.llm import bpe, vocabularies
from routebeat.workspace import shared_folder
from tests.llm.corpora import (
    assert_columns_preserved,
    create_df,
    edge_case_documents,
    generate_prose,
    with_conflicting_columns,
    write_documents,
)
from tests.support.tables import read_rows

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def intermediate_tables(spark):
    return set(Path(shared_folder(spark)).rglob("*.parquet"))


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    clean_docs = {
        doc_id: (generate_prose(doc_id, 120, lang), lang)
        for doc_id, lang in enumerate(["aa", "bb"] * 40)
    }
    dirty_docs = {
        100: ("12 34 56", "aa"),
        101: (None, None),
        102: (clean_docs[0][0].replace(" ", "\n "), "aa"),
        103: (clean_docs[1][0] + " and a few more", "bb"),
    }
    all_docs = clean_docs | dirty_docs
    write_documents(
        tmp_path,
        [
            (doc_id, *fields, "rare" if doc_id < 4 else "common", None)
            for doc_id, fields in all_docs.items()
        ],
    )
    tables_before = intermediate_tables(spark)
    result_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path))
    assert intermediate_tables(spark) == tables_before

    ids_by_stage = {
        name: [row["doc_id"] for row in read_rows(tmp_path, name)]
        for name, _ in corpus_pipeline.STAGES
    }
    assert sorted(ids_by_stage["language_id"]) == [*clean_docs, 102, 103]
    assert sorted(ids_by_stage["exact_dedup"]) == [*clean_docs, 103]
    assert sorted(ids_by_stage["near_dedup"]) == [*clean_docs]
    assert (
        set(ids_by_stage["source_mix"]) < set(clean_docs)
        and sum(doc_id < 4 for doc_id in ids_by_stage["source_mix"]) > 8
    )
    assert Counter(ids_by_stage["bpe_encoding"]) == Counter(ids_by_stage["source_mix"])
    decoded_df = bpe.with_decoded(
        result_df,
        bpe.Vocabulary.from_file(
            vocabularies.resolve_tokenizer_path(vocabularies.RANKS_FILE)
        ),
    )
    assert all(
        row.decoded.decode() == all_docs[row.doc_id][0] for row in decoded_df.collect()
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_edge_case_rows_and_extra_columns(spark, stage):
    rows = [
        *edge_case_documents(),
        *edge_case_documents()[-3:],
        (None, None, None, None, None),
        (None, generate_prose(9, 9), None, "a", 1),
    ]
    docs = with_conflicting_columns(create_df(spark, rows, SCHEMA))
    result_df = stage(spark, docs, "")
    output_rows = result_df.collect()
    assert_columns_preserved(output_rows)
    if stage is corpus_pipeline.encode_tokens:
        assert [bool(row.token_ids) for row in output_rows] == [
            bool(row[1]) for row in rows
        ]
    else:
        assert result_df.dtypes == docs.dtypes and {
            row[:5] for row in output_rows
        } <= set(rows)


def test_empty_corpus_produces_empty_output(spark, no_documents_dir):
    assert corpus_pipeline.run(spark, no_documents_dir).isEmpty()
