"""A word-level encoding cache for byte-level BPE tokenizers that pre-tokenize with `SPLIT_PATTERN`."""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from routebeat.llm.batches import (
    to_binary_array,
    get_binary_buffers,
    lengths_to_offsets,
)

# The pre-tokenization pattern of the GPT-2 family of byte-level tokenizers.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Token ids are packed with this dtype into one binary value per word or text.
TOKEN_ID = np.dtype("<u4")
WORDS_PER_RUN = 256
# Scripts without spaces produce long words, so cached ids are also capped at this many bytes per word of capacity.
ID_BYTES_PER_WORD = 32
WORDS_PER_LOOKUP = 1 << 15
# The 64-bit golden ratio multiplier for Fibonacci hashing.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
# End of the Latin, Greek and Cyrillic blocks. Their letters take at most two bytes, and all libraries agree on them.
COMMON_SCRIPTS_END = 0x500
SPACE, OTHER, LETTER = range(3)

# Maps UTF-8 texts to their packed token ids.
Encoder = Callable[[pa.Array], pa.Array]


def _endings() -> np.ndarray:
    """Build a lookup table that classifies a text's last two bytes: possibly whitespace, definitely a letter, or other."""
    suffix_classes = np.full((256, 256), OTHER, np.uint8)
    letters = filter(str.isalpha, map(chr, range(COMMON_SCRIPTS_END)))
    spaces = filter(str.isspace, map(chr, range(sys.maxunicode + 1)))
    for char_class, characters in ((LETTER, letters), (SPACE, spaces)):
        for encoded in map(str.encode, characters):
            suffix_classes[
                encoded[-1], encoded[-2] if len(encoded) > 1 else slice(None)
            ] = char_class
    return suffix_classes.ravel()


class _BinaryBuffer:
    """A growable buffer of binary values that appends in place to avoid copying existing values each time."""

    def __init__(self) -> None:
        self._data = np.empty(0, np.uint8)
        self._offsets = np.zeros(1, np.int32)
        self.size = 0

    @staticmethod
    def _written(buffer: np.ndarray, start: int, values: np.ndarray) -> np.ndarray:
        if start + len(values) > len(buffer):
            existing = buffer[:start]
            buffer = np.empty(4 * (start + len(values)), buffer.dtype)
            buffer[:start] = existing
        buffer[start : start + len(values)] = values
        return buffer

    @property
    def n_bytes(self) -> int:
        return int(self._offsets[self.size])

    def extend(self, values: pa.Array) -> None:
        (data, offsets), end = get_binary_buffers(values), self.n_bytes
        self._data = self._written(self._data, end, data)
        self._offsets = self._written(self._offsets, self.size, end + offsets)
        self.size += len(values)

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), self.size, buffers).take(indices)


class WordCache:
    """An `Encoder` that splits texts into words and calls the wrapped encoder only on cache misses.

    A word starts at a space or line feed that follows non-whitespace, or at a comma or period that follows a letter.
    No match of the split pattern crosses or looks beyond such a boundary, so concatenating the words' token ids
    gives exactly the ids of the text. `token_bytes` holds each token's length in bytes, indexed by id.

    Cached words are looked up in a hash table whose slots each hold the index of the last word hashed there. Hits
    are verified byte for byte, so a collision only costs a re-encode.
    """

    def __init__(self, encode: Encoder, token_bytes: np.ndarray, capacity: int) -> None:
        self._encode = encode
        self._token_bytes = token_bytes
        self._capacity = capacity
        self._endings = _endings()
        self._slot_bits = (4 * capacity).bit_length()
        self._words = _BinaryBuffer()
        self._ids = _BinaryBuffer()
        self._numbers = None

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of safe split points, with one entry per byte plus one for the end offset."""
        is_start = np.zeros(len(data) + 1, bool)
        shifted = data[2:]
        is_punctuation = (shifted == ord(",")) | (shifted == ord("."))
        is_start[2:-1] = is_punctuation | (shifted == ord(" ")) | (shifted == ord("\n"))
        candidates = np.flatnonzero(is_start[2:])
        prev_class = self._endings[
            np.ndarray(len(shifted), "<u2", data, strides=(1,))[candidates]
        ]
        is_start[2:][
            candidates[
                (prev_class == SPACE)
                | (is_punctuation[candidates] & (prev_class != LETTER))
            ]
        ] = False
        return is_start

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in runs, concatenating them only at safe boundaries, then split the ids by token byte length."""
        data, offsets = get_binary_buffers(words)
        is_break = ~self._word_starts(data)[offsets]
        is_break[::WORDS_PER_RUN] = True
        token_ids = get_binary_buffers(
            self._encode(to_binary_array(data, offsets[is_break]))
        )[0].view(TOKEN_ID)
        return to_binary_array(
            token_ids,
            lengths_to_offsets(self._token_bytes[token_ids]).searchsorted(offsets),
        )

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into words. Return the flattened words and each text's offset into them."""
        data, offsets = get_binary_buffers(texts)
        is_start = self._word_starts(data)
        is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        return to_binary_array(data, starts), starts.searchsorted(offsets)

    def _slots(self, words: pa.Array) -> np.ndarray:
        """Hash each word to a slot using its length and its first and last eight bytes."""
        data, offsets = get_binary_buffers(words)
        uint64_view = np.ndarray(len(data) + 9, "<u8", np.pad(data, 8), strides=(1,))
        lengths = np.diff(offsets).astype(np.uint64)
        unused_bits = 64 - 8 * np.minimum(lengths, 8)
        prefixes = uint64_view[8:][offsets[:-1]] << unused_bits
        suffixes = uint64_view[offsets[1:]] >> unused_bits
        mixed = (
            (prefixes ^ (prefixes >> 32)) * GOLDEN_RATIO
            + (suffixes ^ (suffixes >> 32))
            + lengths
        )
        return (mixed * GOLDEN_RATIO >> (64 - self._slot_bits)).view(np.int64)

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache index, or 0 on a miss."""
        indices = self._numbers.take(self._slots(words))
        return indices * pc.equal(self._words.take(indices), words).to_numpy(
            zero_copy_only=False
        )

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Deduplicate, encode and cache new words. Return the cache index of each input word."""
        dict_encoded = words.dictionary_encode()
        start_index = self._words.size
        unique_words = dict_encoded.dictionary
        self._ids.extend(self._encode_words(unique_words))
        self._words.extend(unique_words)
        self._numbers[self._slots(unique_words)] = np.arange(
            start_index, self._words.size
        )
        return start_index + dict_encoded.indices.to_numpy()

    def _make_room(self) -> None:
        """Lazily create the hash table on the worker, with all slots pointing to the empty word. Evict if over capacity."""
        if self._numbers is None:
            self._numbers = np.zeros(1 << self._slot_bits, np.int32)
            for buffer in (self._words, self._ids):
                buffer.extend(pa.array([b""]))
        while (
            self._words.size > self._capacity
            or self._ids.n_bytes > self._capacity * ID_BYTES_PER_WORD
        ):
            # Frequent words tend to appear early, so evict the newer half.
            self._words.size = self._ids.size = (self._words.size + 1) // 2
            self._numbers[self._numbers >= self._words.size] = 0

    def __call__(self, texts: pa.Array) -> pa.Array:
        words, text_offsets = self._cut(texts)
        if not len(words):
            return texts
        self._make_room()
        batches = (
            words[start : start + WORDS_PER_LOOKUP]
            for start in range(0, len(words), WORDS_PER_LOOKUP)
        )
        indices = np.concatenate(list(map(self._look_up, batches)))
        if len(misses := np.flatnonzero(indices == 0)):
            indices[misses] = self._learn(words.take(misses))
        data, offsets = get_binary_buffers(self._ids.take(indices))
        return to_binary_array(data, offsets[text_offsets])
