"""Shingle sets and their MinHash summaries: LSH band keys to find candidates, and odd sketches to verify them.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit per MinHash sample. Samples shared by two documents
cancel in the XOR of their sketches, leaving only the differences. At high similarities, a sketch of a few hundred
bits is therefore as accurate as the 1 KB MinHash signature it was built from.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

SUMMARY_TYPE = "struct<n_shingles: bigint, set_digest: binary, bands: array<bigint>, sketch: binary>"
# The multipliers of the SplitMix64 finaliser.
HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
SHINGLES_PER_PASS = 1024


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and search parameters for near-duplicate detection.

    Two texts are near-duplicates if their sets of `shingle_words`-word shingles have a Jaccard similarity of at
    least `percent`. Text is split on ASCII whitespace and only A-Z is lowercased; a text shorter than one shingle
    is treated as a single shingle. LSH banding and the sketch filter each have a false negative rate of at most
    `miss_chance` for pairs exactly at the threshold, and a much lower rate for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    samples: int = 256
    sketch_bits: int = 512
    miss_chance: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or self.sketch_bits % 64
        ):
            raise ValueError(
                "Shingles need a word, percent must be 1 to 100, and sketch_bits a multiple of 64"
            )

    def banding(self) -> tuple[int, int]:
        """Return the LSH (bands, rows per band) that meets `miss_chance` with the most rows, then the fewest bands."""
        for rows in range(self.samples, 0, -1):
            for bands in range(1, self.samples // rows + 1):
                if (1 - (self.percent / 100) ** rows) ** bands <= self.miss_chance:
                    return bands, rows
        raise ValueError("There are too few samples for so low a similarity")

    def max_differing_bits(self) -> int:
        """Return the sketch Hamming distance cutoff, from the exact distribution for a pair at the threshold.

        Each sample differs with probability 1 - J, in which case it flips two random bits of the XOR.
        """
        set_fraction = np.arange(self.sketch_bits + 1) / self.sketch_bits
        pmf = (set_fraction == 0).astype(float)

        def flip_random_bit(prior: np.ndarray) -> np.ndarray:
            return np.roll(prior * (1 - set_fraction), 1) + np.roll(
                prior * set_fraction, -1
            )

        for _ in range(self.samples):
            pmf += (1 - self.percent / 100) * (
                flip_random_bit(flip_random_bit(pmf)) - pmf
            )
        return int(np.searchsorted(pmf.cumsum(), 1 - self.miss_chance))

    def confirm(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return a boolean matrix of near-duplicate pairs, using exact Jaccard similarity on unhashed shingles."""
        shingle_ids = defaultdict(itertools.count().__next__)
        sets = []
        for text in texts:
            words = text.lower().split()
            shingles = set(
                map(
                    b" ".join,
                    zip(
                        *(words[i:] for i in range(min(self.shingle_words, len(words))))
                    ),
                )
            )
            sets.append(
                np.fromiter(map(shingle_ids.__getitem__, shingles), int, len(shingles))
            )
        sizes = np.array([len(shingles) for shingles in sets])
        intersections = _intersection_sizes(
            np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets), len(sets)
        )
        return 100 * intersections >= self.percent * np.maximum(
            sizes[:, None] + sizes - intersections, 1
        )


def _intersection_sizes(
    set_ids: np.ndarray, items: np.ndarray, n_sets: int
) -> np.ndarray:
    """Compute intersection sizes between distinct sets as A @ A.T, where A is the incidence matrix of shared items."""
    is_shared = np.bincount(items) > 1
    set_ids = set_ids[is_shared[items]]
    columns = (is_shared.cumsum() - 1)[items[is_shared[items]]]
    batch_ids, columns = np.divmod(columns, SHINGLES_PER_PASS)
    counts = np.zeros((n_sets, n_sets))
    for batch_id in range(batch_ids.max(initial=-1) + 1):
        incidence = np.zeros((n_sets, SHINGLES_PER_PASS), np.float32)
        in_batch = batch_ids == batch_id
        incidence[set_ids[in_batch], columns[in_batch]] = 1
        counts += incidence @ incidence.T
    return counts


def _mix_hash(values: np.ndarray) -> np.ndarray:
    for multiplier in HASH_MULTIPLIERS:
        values = (values ^ values >> np.uint64(30)) * multiplier
    return values ^ values >> np.uint64(31)


class Sketcher:
    """Builds MinHash summaries and compares odd sketches for the given `SimilaritySettings`."""

    def __init__(self, similarity: SimilaritySettings) -> None:
        rng = np.random.default_rng(similarity.seed)
        self._similarity = similarity
        self._max_differing_bits = similarity.max_differing_bits()
        self._permutations = (
            rng.integers(1 << 32, size=(similarity.samples, 1), dtype=np.uint32) | 1
        )
        self._sample_salts = rng.integers(
            1 << 64, size=similarity.samples, dtype=np.uint64
        )
        self._n_bands, self._band_rows = similarity.banding()

    def _shingle_hashes(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of a text's shingles."""
        words = text.lower().split()
        words = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        width = min(self._similarity.shingle_words, max(len(words), 1))
        hashes = words[: len(words) - width + 1]
        for offset in range(1, width):
            hashes = hashes * HASH_MULTIPLIERS[0] + words[offset : offset + len(hashes)]
        hashes = np.sort(_mix_hash(hashes))
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def shingle_lists(self, texts: pa.Array) -> pa.Array:
        """Return the list of distinct shingle hashes for each UTF-8 text."""
        hashes = [
            self._shingle_hashes(text).view(np.int64) for text in texts.to_pylist()
        ]
        return pa.array(hashes, pa.list_(pa.int64()))

    def _minima(self, hashes: np.ndarray) -> np.ndarray:
        values = hashes.astype(np.uint32)
        minima = np.full(len(self._permutations), 2**32 - 1, np.uint32)
        for start in range(0, len(values), SHINGLES_PER_PASS):
            minima = np.minimum(
                minima,
                (self._permutations * values[start : start + SHINGLES_PER_PASS]).min(
                    axis=1
                ),
            )
        return minima

    def summarize(self, texts: pa.Array) -> pa.Array:
        """Return a `SUMMARY_TYPE` struct for each UTF-8 text. Identical shingle sets produce identical summaries."""
        summaries = []
        n_bits = self._similarity.sketch_bits
        for text in texts.to_pylist():
            hashes = self._shingle_hashes(text)
            signature = _mix_hash(self._minima(hashes) ^ self._sample_salts)
            bands = (
                signature[: self._n_bands * self._band_rows]
                .reshape(self._n_bands, -1)
                .sum(axis=1)
            )
            flip_counts = np.bincount(
                signature.view(np.int64) % n_bits, minlength=n_bits
            )
            sketch = np.packbits(flip_counts & 1).tobytes()
            summaries.append(
                (
                    len(hashes),
                    xxhash.xxh3_128_digest(hashes),
                    bands.view(np.int64),
                    sketch,
                )
            )
        columns = [pa.array(column) for column in zip(*summaries)]
        return pa.StructArray.from_arrays(
            columns, ["n_shingles", "set_digest", "bands", "sketch"]
        )

    def verify(self, sketches: Sequence[bytes]) -> np.ndarray:
        """Return a boolean matrix of candidate pairs whose sketches are within the Hamming distance cutoff."""
        return hamming_distances(sketches) <= self._max_differing_bits

    def estimate(self, sketches: Sequence[bytes]) -> np.ndarray:
        """Estimate pairwise Jaccard similarity from the XOR of the sketches. Most accurate at high similarities."""
        n_bits = self._similarity.sketch_bits
        n_samples = self._similarity.samples
        parity_bias = np.maximum(
            1 - 2 * hamming_distances(sketches) / n_bits,
            np.exp(-4 * n_samples / n_bits),
        )
        return 1 + n_bits / (4 * n_samples) * np.log(parity_bias)


def hamming_distances(sketches: Sequence[bytes]) -> np.ndarray:
    """Return the pairwise Hamming distances between sketches (the popcount of their XOR)."""
    words = (
        np.frombuffer(b"".join(sketches), np.uint64).reshape(len(sketches), -1).T.copy()
    )
    xor_chunks = (
        words[:, start : start + 64, None] ^ words[:, None]
        for start in range(0, len(sketches), 64)
    )
    return np.concatenate(
        [np.bitwise_count(chunk).sum(axis=0, dtype=np.uint16) for chunk in xor_chunks]
    )
