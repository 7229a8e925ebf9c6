"""Tests for the range coder and token ID files."""

import itertools
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from routebeat.llm import queries, token_files, vocabularies
from routebeat.llm.range_coder import ID_LIMIT, CorruptBlock, decode_block, encode_block
from routebeat.llm.words import TOKEN_ID
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_prose,
    texts_by_id,
    with_conflicting_columns,
)
from tests.support.tables import assert_rows

END_ID = 2


def expected_documents(rows, tokenizer_name=vocabularies.TOKENIZER_FILE):
    """Return (doc_id, start, n_tokens, packed token IDs) for each row. Rows must already be sorted."""
    tokenizer = Tokenizer.from_file(vocabularies.resolve_tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    ids_per_doc = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID]
        for _, text in rows
    ]
    starts = itertools.accumulate(map(len, ids_per_doc), initial=0)
    return [
        (row[0], start, len(ids), np.array(ids, TOKEN_ID).tobytes())
        for row, start, ids in zip(rows, starts, ids_per_doc)
    ]


@pytest.mark.parametrize("n_distinct", [1, 3, 300, ID_LIMIT])
@pytest.mark.parametrize("size", [1, 2, 511, 512, 513, 5000, 300_000])
def test_block_round_trips(size, n_distinct):
    ids = np.random.default_rng(size).integers(n_distinct, size=size, dtype=TOKEN_ID)
    assert np.array_equal(decode_block(encode_block(ids)), ids)


@pytest.mark.parametrize("usual", [0, 2])
def test_long_run_followed_by_unseen_token_round_trips(usual):
    ids = np.array([*[usual] * 300_000, 1], TOKEN_ID)
    assert np.array_equal(decode_block(encode_block(ids)), ids)


def test_each_context_order_improves_compression():
    def bits_per_id(ids):
        return 8 * len(encode_block(ids.astype(TOKEN_ID))) / len(ids)

    rng = np.random.default_rng(2)
    assert bits_per_id(rng.choice(4, 50_000, p=[0.91, 0.03, 0.03, 0.03])) < 1.3
    assert bits_per_id(np.tile(rng.permutation(61), 800)) < 0.4
    # Any ID can follow any other, but the previous two IDs uniquely determine the next.
    assert (
        bits_per_id(np.tile([0, 0, 1, 0, 2, 0, 3, 1, 1, 2, 1, 3, 2, 2, 3, 3], 3000))
        < 0.3
    )


@pytest.mark.parametrize("at", [0, 5, 17, -1])
def test_detects_corrupt_block(at):
    # Flip one bit to simulate corruption.
    corrupted = bytearray(encode_block(np.arange(1000, dtype=TOKEN_ID)))
    corrupted[at] ^= 1
    with pytest.raises(CorruptBlock):
        decode_block(bytes(corrupted))


def test_stored_ids_match_reference_tokenizer(spark, corpus_dir, many_partitions):
    expected = expected_documents(list(texts_by_id(corpus_dir).items()))
    assert_rows(
        queries.stored_token_ids(spark, corpus_dir),
        [(*row[:3], zlib.crc32(row[3])) for row in expected],
    )


@pytest.mark.parametrize(
    "tokenizer_name", [vocabularies.TOKENIZER_FILE, "word_bpe_49k.json"]
)
def test_handles_multiple_frames_duplicates_and_doc_id_range(
    spark, tmp_path, monkeypatch, many_partitions, tokenizer_name
):
    for name, size in {"FRAME_IDS": 200, "MAX_BLOCK_IDS": 150}.items():
        monkeypatch.setattr(token_files, name, size)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((i, generate_prose(i, i)) for i in range(20, 70)),
        *[(70, "twice")] * 2,
        (None, "last"),
    ]
    docs = with_conflicting_columns(create_df(spark, reversed(rows)))
    token_files.write_token_files(
        docs, str(tmp_path), vocabularies.resolve_tokenizer_path(tokenizer_name), END_ID
    )
    expected = expected_documents(rows, tokenizer_name)
    assert_rows(token_files.read_token_files(spark, str(tmp_path)), expected)
    expected_in_range = [row for row in expected if row[0] in range(30, 41)]
    assert_rows(
        token_files.read_token_files(spark, str(tmp_path), (30, 40)), expected_in_range
    )
