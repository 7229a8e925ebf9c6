"""Adaptive range coder for token ids. Each block is checksummed and starts from a fresh model.

Arithmetic coding is sequential, so a block is split into contiguous segments (*lanes*) that are coded in lockstep
as elements of NumPy vectors. Each lane has its own coder state and context, and all lanes update a shared model.

Block layout (little-endian): the CRC-32 of the rest of the block; the id count, the CRC-32 of the ids and the
alphabet length, 32 bits each; the alphabet, a zlib-compressed bitmap of the ids present; a 16-bit word count per
lane; and each lane's 32-bit words.
"""

from __future__ import annotations

import math
import struct
import zlib

import numpy as np

from routebeat.llm.batches import lengths_to_offsets
from routebeat.llm.words import TOKEN_ID

HEADER = "<III"
LANE_IDS = 512
ID_LIMIT = 1 << 21

# Probabilities are fixed-point intervals in [0, SCALE). The order-0 model uses lower precision and is scaled up.
SCALE_BITS = 28
SCALE = 1 << SCALE_BITS
ORDER_0_SCALE = 1 << 17
# The coder's range is 62 bits wide. Below 30 bits it emits a 32-bit word, which only a carry can still change.
WORD_BITS, LOW_BITS = 32, 30

ORDER_2_SLOTS = 1 << 17
# A mixer context encodes which predictions hit on the last two ids (4 bits) and whether they now agree (1 bit).
N_MIXER_CONTEXTS = 32
# Pseudocounts per mixer context for each outcome: no hit, order-1 hit only, order-2 hit only, both hit.
PRIOR_OUTCOMES = (4, 0.5, 0.5, 0.5)
MAX_PREDICTION_WEIGHT = 0.99


class CorruptBlock(ValueError):
    """Raised when a block fails checksum validation."""


class _Mixer:
    """Context-mixing model that gives each lane's next-symbol distribution as a weighted sum of three predictions.

    Order 0 uses observed symbol frequencies. Orders 1 and 2 predict the symbol that last followed the same one- or
    two-symbol context, weighted by their hit rates in the current mixer context. Predictions are updated at every
    step; frequencies and weights are recomputed each time the step count doubles.
    """

    def __init__(self, n_symbols: int, n_lanes: int) -> None:
        self._counts = np.ones(n_symbols, np.int64)
        self._outcomes = np.tile(PRIOR_OUTCOMES, N_MIXER_CONTEXTS)
        self._after_one = np.zeros(n_symbols, np.int32)
        self._after_two = np.zeros(ORDER_2_SLOTS, np.int32)
        self._context_1 = self._context_2 = np.zeros(n_lanes, np.int64)
        self._history = np.zeros(n_lanes, np.uint8)
        self._new_symbols = []
        self._new_outcomes = []
        self._n_steps = 0

    def _catch_up(self) -> None:
        for totals, pending in (
            (self._counts, self._new_symbols),
            (self._outcomes, self._new_outcomes),
        ):
            while pending:
                totals += np.bincount(
                    np.concatenate(pending[-16:]), minlength=len(totals)
                )
                del pending[-16:]
        self._frequencies = (
            self._counts * ORDER_0_SCALE // self._counts.sum() + 1
        ).astype(np.int32)
        self._below, self._symbol_at = (
            self._frequencies.cumsum(dtype=np.int32) - self._frequencies,
            None,
        )
        misses, hits_1, hits_2, hits_both = self._outcomes.reshape(-1, 4).T
        scale_factor = (
            MAX_PREDICTION_WEIGHT * SCALE / (misses + hits_1 + hits_2 + hits_both)
        )
        weight_1 = (scale_factor * hits_1).astype(np.int32)
        weight_2 = (scale_factor * (hits_2 + hits_both)).astype(np.int32)
        self._weights = (
            (SCALE - weight_1 - weight_2) // int(self._frequencies.sum()),
            weight_1,
            weight_2,
        )

    def predict(self) -> None:
        """Compute each lane's predictions and mixing weights for the next symbol."""
        if self._n_steps.bit_count() <= 1:
            self._catch_up()
        self._guess_1, self._guess_2 = self._after_one.take(
            self._context_1
        ), self._after_two.take(self._context_2)
        self._situation = self._history + (self._guess_1 == self._guess_2).view(
            np.uint8
        )
        mixer_context = self._situation.astype(np.int64)
        self._unit, self._weight_1, self._weight_2 = (
            weights.take(mixer_context) for weights in self._weights
        )

    def symbols_at(self, points: np.ndarray) -> np.ndarray:
        """Return the symbols whose intervals contain `points`. Prediction weights come first in a symbol's interval."""
        if self._symbol_at is None:
            self._symbol_at = np.arange(len(self._counts), dtype=np.int32).repeat(
                self._frequencies
            )
        in_order = self._guess_1 <= self._guess_2
        zeros = np.zeros_like(points)
        offset_1 = (
            points
            - self._below.take(self._guess_1) * self._unit
            - self._weight_2 * ~in_order
        )
        offset_2 = (
            points
            - self._below.take(self._guess_2) * self._unit
            - self._weight_1 * in_order
        )
        points = points - np.minimum(np.maximum(offset_1, zeros), self._weight_1)
        points -= np.minimum(np.maximum(offset_2, zeros), self._weight_2)
        return self._symbol_at.take((points / self._unit).astype(np.int32))

    def learn(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the model with the observed symbols and return their pre-update interval starts and sizes."""
        hit_1 = self._guess_1 == symbols
        hit_2 = self._guess_2 == symbols
        indices = symbols.astype(np.int64)
        starts = self._below.take(indices) * self._unit
        starts += self._weight_1 * (self._guess_1 < symbols) + self._weight_2 * (
            self._guess_2 < symbols
        )
        sizes = (
            self._frequencies.take(indices) * self._unit
            + self._weight_1 * hit_1
            + self._weight_2 * hit_2
        )
        outcome = hit_1.view(np.uint8) + 2 * hit_2.view(np.uint8)
        self._new_symbols.append(symbols)
        self._new_outcomes.append(4 * self._situation + outcome)
        self._history = (4 * self._history + 2 * outcome) & (N_MIXER_CONTEXTS - 1)
        # If several lanes share a context, the last lane overwrites the others.
        self._after_one[self._context_1] = self._after_two[self._context_2] = symbols
        self._context_1, self._context_2 = indices, (
            self._context_1 * 40_503 + indices
        ) & (ORDER_2_SLOTS - 1)
        self._n_steps += 1
        return starts, sizes


def _encode_lanes(mixer: _Mixer, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode symbols of shape (step, lane); return the word count per lane and the concatenated words."""
    n_steps, n_lanes = symbols.shape
    low, width = np.zeros(n_lanes, np.int64), np.full(
        n_lanes, 1 << (WORD_BITS + LOW_BITS)
    )
    words, cursor = np.zeros((n_steps + 2) * n_lanes, np.int64), np.arange(n_lanes)

    def emit_words(lanes: np.ndarray) -> None:
        lows, positions = low[lanes], cursor[lanes]
        words[positions], cursor[lanes] = lows >> LOW_BITS, positions + n_lanes
        low[lanes] = (lows & ((1 << LOW_BITS) - 1)) << WORD_BITS

    for step_symbols in symbols:
        mixer.predict()
        starts, sizes = mixer.learn(step_symbols)
        width >>= SCALE_BITS
        low += width * starts
        width *= sizes
        renorm_lanes = np.flatnonzero(width < (1 << LOW_BITS))
        emit_words(renorm_lanes)
        width[renorm_lanes] <<= WORD_BITS
    for _ in range(2):
        emit_words(np.arange(n_lanes))

    n_words = cursor // n_lanes
    words = words.reshape(-1, n_lanes)[: n_words.max()]
    for i in range(len(words) - 1, 0, -1):
        words[i - 1] += words[i] >> WORD_BITS
    return (
        n_words.astype("<u2"),
        words.astype("<u4").T[np.arange(len(words)) < n_words[:, None]],
    )


def _decode_lanes(
    mixer: _Mixer, n_words: np.ndarray, words: np.ndarray, n_steps: int
) -> np.ndarray:
    words = words.astype(np.int64)
    extra_bits = WORD_BITS - LOW_BITS
    cursor = lengths_to_offsets(n_words)[:-1] + 1
    code = (words[cursor - 1] << LOW_BITS) | (words[cursor] >> extra_bits)
    words = ((words[:-1] & ((1 << extra_bits) - 1)) << LOW_BITS) | (
        words[1:] >> extra_bits
    )
    width = np.full(len(n_words), 1 << (WORD_BITS + LOW_BITS))
    symbols = np.empty((n_steps, len(n_words)), np.int32)
    for step_symbols in symbols:
        mixer.predict()
        width >>= SCALE_BITS
        step_symbols[:] = mixer.symbols_at((code // width).astype(np.int32))
        starts, sizes = mixer.learn(step_symbols)
        code -= width * starts
        width *= sizes
        renorm_lanes = np.flatnonzero(width < (1 << LOW_BITS))
        positions = cursor[renorm_lanes]
        code[renorm_lanes], cursor[renorm_lanes] = (
            code[renorm_lanes] << WORD_BITS
        ) | words[positions], positions + 1
        width[renorm_lanes] <<= WORD_BITS
    return symbols


def _lanes_and_steps(n_ids: int) -> tuple[int, int]:
    n_lanes = math.ceil(n_ids / LANE_IDS)
    return n_lanes, math.ceil(n_ids / n_lanes)


def _transpose_blocked(matrix: np.ndarray) -> np.ndarray:
    """Return a contiguous transpose, computed in cache-sized chunks."""
    return np.concatenate(
        [chunk.T.copy() for chunk in np.split(matrix, range(32, len(matrix), 32))],
        axis=1,
    )


def encode_block(ids: np.ndarray) -> bytes:
    """Encode a non-empty array of packed token ids. Uses about 30 bytes of memory per id."""
    if not len(ids) or ids.max() >= ID_LIMIT:
        raise ValueError(
            f"A block needs at least one id, and ids must be below {ID_LIMIT}"
        )
    present = np.zeros(ids.max() + 1, bool)
    present[ids] = True
    n_lanes, n_steps = _lanes_and_steps(len(ids))
    symbols = np.pad(
        (present.cumsum(dtype=np.int32) - 1)[ids], (0, n_lanes * n_steps - len(ids))
    )
    n_words, words = _encode_lanes(
        _Mixer(present.sum(), n_lanes),
        _transpose_blocked(symbols.reshape(n_lanes, n_steps)),
    )
    alphabet = zlib.compress(np.packbits(present))
    body = b"".join(
        [
            struct.pack(HEADER, len(ids), zlib.crc32(ids), len(alphabet)),
            alphabet,
            n_words,
            words,
        ]
    )
    return zlib.crc32(body).to_bytes(4, "little") + body


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block to packed token ids, validating the block checksum before decoding and the id checksum after."""
    body = memoryview(block)[4:]
    header_size = struct.calcsize(HEADER)
    if len(body) < header_size or int.from_bytes(block[:4], "little") != zlib.crc32(
        body
    ):
        raise CorruptBlock("A block of token ids is damaged")
    n_ids, checksum, alphabet_size = struct.unpack_from(HEADER, body)
    bitmap = zlib.decompress(body[header_size:][:alphabet_size])
    payload = body[header_size + alphabet_size :]
    alphabet = np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8))).astype(
        TOKEN_ID
    )
    n_lanes, n_steps = _lanes_and_steps(n_ids)
    n_words = np.frombuffer(payload, "<u2", n_lanes)
    words = np.frombuffer(payload[2 * n_lanes :], "<u4")
    ids = alphabet[
        _transpose_blocked(
            _decode_lanes(_Mixer(len(alphabet), n_lanes), n_words, words, n_steps)
        ).ravel()[:n_ids]
    ]
    if zlib.crc32(ids) != checksum:
        raise CorruptBlock(
            "A block of token ids decodes to other ids than were written"
        )
    return ids
