"""Byte-level BPE encoding and decoding with a ranked vocabulary, producing the same token ids as tiktoken.

Pieces of similar length are padded into one matrix. On each iteration, every row merges its leftmost lowest-ranked
pair and shifts left, and rows with no remaining merges are removed. Encoding and decoding are both map-only:
only the vocabulary, whose size is independent of the data, is broadcast.
"""

from __future__ import annotations

import base64
import heapq
import itertools
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from routebeat.llm.batches import (
    to_binary_array,
    broadcast_with_code,
    get_binary_buffers,
    map_chunks,
    lengths_to_offsets,
)
from routebeat.llm.frames import TEXT_BYTES, pack_rows, unpack_rows
from routebeat.llm.words import GOLDEN_RATIO, SPLIT_PATTERN, TOKEN_ID, WordCache

# Sentinel used both to pad rows of ids and as the rank of a pair that forms no token.
NONE = np.iinfo(np.int32).max
BUCKET_WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256, 512, 1024)
WORD_CACHE_SIZE = 300_000


class PairTable:
    """A linear-probing hash table that maps two adjacent token ids to the rank of their merged token."""

    FREE = -1

    def __init__(
        self, left_ids: np.ndarray, right_ids: np.ndarray, ranks: np.ndarray
    ) -> None:
        self._bits = max(4 * len(ranks), 1).bit_length()
        keys, home_slots = self._locate(left_ids, right_ids)
        order = home_slots.argsort()
        steps = np.arange(len(ranks))
        # Insert in home-slot order: each pair takes its home slot or, on collision, the slot after the previous pair.
        slots = np.maximum.accumulate(home_slots[order] - steps) + steps
        size = max(1 << self._bits, slots.max(initial=0) + 1) + 1
        self._keys = np.full(size, self.FREE, np.int64)
        self._ranks = np.full(size, NONE, np.int32)
        self._keys[slots], self._ranks[slots] = keys[order], ranks[order]

    def _locate(
        self, left_ids: np.ndarray, right_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = (left_ids.astype(np.int64) << 32 | right_ids).ravel()
        return keys, (
            keys.view(np.uint64) * GOLDEN_RATIO >> np.uint64(64 - self._bits)
        ).view(np.int64)

    def ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Look up the rank of each pair, preserving the input shape."""
        keys, slots = self._locate(left_ids, right_ids)
        pending = np.arange(len(keys))
        while len(pending):
            slot_keys = self._keys[slots[pending]]
            pending = pending[(slot_keys != keys[pending]) & (slot_keys != self.FREE)]
            slots[pending] += 1
        return self._ranks[slots].reshape(left_ids.shape)


class Vocabulary:
    """A BPE vocabulary in which each token's rank is also its id. All 256 single bytes must be tokens."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = dict(ranks)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        pairs = [
            (ranks[token[:split_pos]], ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        ]
        self._pairs = PairTable(*np.array(pairs, np.int32).reshape(-1, 3).T)

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Load a `.tiktoken` file, which has one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().strip().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def _merge_rows(
        self, ids: np.ndarray, piece_idx: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply merges, yielding finished rows with their piece indices. The first and last columns must be padding."""
        ranks = self._pairs.ranks(ids[:, :-1], ids[:, 1:])
        while len(ids):
            pos = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(ids)), pos]
            active = merged != NONE
            yield ids[~active], piece_idx[~active]
            ids, ranks, piece_idx, pos, merged = (
                values[active] for values in (ids, ranks, piece_idx, pos, merged)
            )
            rows = np.arange(len(ids))
            is_before = np.arange(ranks.shape[1]) < pos[:, None]
            ids = np.where(is_before, ids[:, :-1], ids[:, 1:])
            ranks = np.where(is_before[:, :-1], ranks[:, :-1], ranks[:, 1:])
            ids[rows, pos] = merged
            ranks[rows, pos - 1] = self._pairs.ranks(ids[rows, pos - 1], merged)
            ranks[rows, pos] = self._pairs.ranks(merged, ids[rows, pos + 1])

    def _merge_long(self, piece: bytes) -> list[int]:
        """Merge a long piece using a heap, in the same order as `_merge_rows` but without its quadratic cost."""
        end_of = {pos: pos + 1 for pos in range(len(piece))}
        start_of = {pos + 1: pos for pos in range(len(piece))}
        heap = []

        def push_candidate(boundary: int) -> None:
            start = start_of.get(boundary)
            end = end_of.get(boundary)
            if (
                start is not None
                and end is not None
                and (rank := self.ranks.get(piece[start:end])) is not None
            ):
                heapq.heappush(heap, (rank, start, boundary, end))

        for boundary in range(1, len(piece)):
            push_candidate(boundary)
        while heap:
            _, start, boundary, end = heapq.heappop(heap)
            if end_of.get(start) == boundary and end_of[boundary] == end:
                end_of[start], start_of[end] = end_of.pop(boundary), start_of.pop(
                    boundary
                )
                push_candidate(start)
                push_candidate(end)
        return [self.ranks[piece[start:end]] for start, end in end_of.items()]

    def _encoded_rows(
        self, pieces: list[bytes]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield padded rows of token ids with their piece indices. Pieces already in the vocabulary skip merging."""
        direct_ids = np.array(
            [self.ranks.get(piece, NONE) for piece in pieces], np.int32
        )
        yield direct_ids[:, None], np.arange(len(pieces))
        data, offsets = get_binary_buffers(pa.array(pieces, pa.binary()))
        lengths = np.diff(offsets)
        buckets = np.where(
            direct_ids == NONE, np.searchsorted(BUCKET_WIDTHS, lengths), -1
        )
        for bucket, width in enumerate(BUCKET_WIDTHS):
            piece_idx = np.flatnonzero(buckets == bucket)
            cols = np.arange(-1, width + 1)
            ids = self._byte_ids[
                data.take(offsets[piece_idx, None] + cols, mode="clip")
            ]
            yield from self._merge_rows(
                np.where((cols >= 0) & (cols < lengths[piece_idx, None]), ids, NONE),
                piece_idx,
            )
        for index in np.flatnonzero(buckets == len(BUCKET_WIDTHS)):
            yield np.array([self._merge_long(pieces[index])], np.int32), np.array(
                [index]
            )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each UTF-8 text as packed token ids. Special-token strings are treated as ordinary text."""
        pieces_by_text = list(
            map(
                regex.compile(SPLIT_PATTERN).findall,
                texts.cast(pa.string()).to_pylist(),
            )
        )
        encoded = list(
            self._encoded_rows(
                list(map(str.encode, itertools.chain.from_iterable(pieces_by_text)))
            )
        )
        ids = np.concatenate([rows[rows != NONE] for rows, _ in encoded])
        piece_idx = np.concatenate(
            [
                np.repeat(piece_idx, (rows != NONE).sum(axis=1))
                for rows, piece_idx in encoded
            ]
        )
        order = piece_idx.argsort(kind="stable")
        piece_offsets = lengths_to_offsets(np.fromiter(map(len, pieces_by_text), int))
        return to_binary_array(
            ids[order].astype(TOKEN_ID), piece_idx[order].searchsorted(piece_offsets)
        )

    def cached_encoder(self, capacity: int = WORD_CACHE_SIZE) -> WordCache:
        """Wrap `encode` in a cache of about `capacity` words."""
        return WordCache(
            self.encode, np.diff(get_binary_buffers(self._tokens)[1]), capacity
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        tokens = self._tokens.take(token_ids.flatten())
        if tokens.null_count:
            raise ValueError("A token id is null or not in the vocabulary")
        data, offsets = get_binary_buffers(tokens)
        return to_binary_array(
            data,
            offsets[
                lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
            ],
        )


def _unpack_token_ids(packed_ids: pa.Array) -> pa.Array:
    data, offsets = get_binary_buffers(packed_ids)
    return pa.ListArray.from_arrays(offsets // TOKEN_ID.itemsize, data.view("<i4"))


def with_token_ids(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `token_ids`, which is empty for null or empty text. Invalid UTF-8 bytes are encoded as U+FFFD."""
    encoder = broadcast_with_code(docs.sparkSession, vocabulary.cached_encoder())
    token_ids = map_chunks(
        lambda texts: _unpack_token_ids(encoder.value(texts)), TEXT_BYTES, "array<int>"
    )
    return docs.withColumn("token_ids", token_ids)


def with_decoded(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into the binary column `decoded`, which is empty for a null list. Unknown ids raise."""
    vocab_bc = broadcast_with_code(df.sparkSession, vocabulary)
    return df.withColumn(
        "decoded",
        map_chunks(lambda ids: vocab_bc.value.decode(ids), "token_ids", "binary"),
    )


def with_round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Combine `with_token_ids` and `with_decoded`, using one Python worker per task instead of two."""
    codec_bc = broadcast_with_code(
        docs.sparkSession, (vocabulary.cached_encoder(), vocabulary.decode)
    )

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        encode, decode = codec_bc.value
        token_ids = _unpack_token_ids(encode(texts))
        return pa.StructArray.from_arrays(
            [token_ids, decode(token_ids)], ["token_ids", "decoded"]
        )

    result = map_chunks(
        encode_and_decode, TEXT_BYTES, "struct<token_ids: array<int>, decoded: binary>"
    ).alias("both")
    return unpack_rows(
        pack_rows(docs, result).select("row", "both.*"), "token_ids", "decoded"
    )
