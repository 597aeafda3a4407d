"""Shingle sets and their b-bit MinHash sketches (Li and König, 2010)."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from skyledger.llm.arrays import (
    sizes_to_offsets,
    distinct,
    pack_binaries,
    pack_lists,
    pair_hashes,
    concat_ranges,
    mix64,
)
from skyledger.llm.texts import split_words, hash_windows, hash_words

SKETCH_SCHEMA = (
    "n_shingles long, set_digest binary, signature binary, bands array<long>"
)


@dataclass(frozen=True)
class MinHash:
    """MinHash with `bands` LSH bands of `rows` minima each. Signatures store their low `bits` bits.

    By default, two sets of similarity 0.75 share no band with a probability of 5 in a million.
    """

    shingle_words: int = 5
    bands: int = 32
    rows: int = 4
    bits: int = 4

    def __post_init__(self) -> None:
        if 64 % self.bits or self.minima * self.bits % 64:
            raise ValueError("the kept bits must fill whole 64-bit words")

    @property
    def minima(self) -> int:
        """The number of hash functions."""
        return self.bands * self.rows

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles, after ASCII lowercasing.

        A text shorter than `shingle_words` has one shingle, and a text without words has none.
        """
        words, word_counts = split_words(pc.ascii_lower(texts))
        padding = self.shingle_words - 1
        padded = np.insert(
            hash_words(words), np.repeat(np.cumsum(word_counts), padding), 0
        )
        shingle_counts = np.maximum(word_counts - padding, word_counts > 0)
        starts = concat_ranges(
            sizes_to_offsets(word_counts + padding)[:-1], shingle_counts
        )
        shingles = hash_windows(padded, starts, self.shingle_words)
        return [
            distinct(text_shingles)
            for text_shingles in np.split(shingles, np.cumsum(shingle_counts)[:-1])
        ]

    def sketch(self, texts: pa.Array) -> dict:
        """Compute the `SKETCH_SCHEMA` columns for a batch of texts."""
        sets = self.shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in sets])
        minima = self._minima(np.concatenate(sets).astype(np.uint32), sizes)

        band_hashes = np.arange(self.bands, dtype=np.uint64)
        for row in range(self.rows):
            band_hashes = pair_hashes(band_hashes, minima[:, row :: self.rows])
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        low_bits = (minima & np.uint64(2**self.bits - 1)).reshape(
            len(sets), -1, len(shifts)
        )
        packed = np.bitwise_or.reduce(low_bits << shifts, axis=2)
        return {
            "n_shingles": sizes,
            "set_digest": pa.array(
                [xxhash.xxh3_128_digest(shingles) for shingles in sets]
            ),
            "signature": pack_binaries(
                packed.ravel(), np.full(len(sets), packed.shape[1])
            ),
            "bands": pack_lists(
                band_hashes.ravel().view(np.int64), np.full(len(sets), self.bands)
            ),
        }

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate pairwise Jaccard similarity between signatures, given as rows of 64-bit words.

        The estimate corrects for chance collisions in the low bits of different minima.
        """
        lsb_mask = np.uint64(sum(1 << shift for shift in range(0, 64, self.bits)))
        mismatches = np.zeros((len(left), len(right)), np.int32)
        batch_size = max(1, 2**16 // right.size)
        for start in range(0, len(left), batch_size):
            diff_bits = left[start : start + batch_size, None] ^ right
            fold_shift = 1
            while fold_shift < self.bits:
                diff_bits |= diff_bits >> np.uint64(fold_shift)
                fold_shift *= 2
            mismatches[start : start + batch_size] = np.bitwise_count(
                diff_bits & lsb_mask
            ).sum(2)
        return self._corrected(self.minima - mismatches)

    def least_estimate(
        self, similarity: float, false_negative_rate: float = 1e-6
    ) -> float:
        """Return an estimate cutoff with at most `false_negative_rate` for pairs of this `similarity`."""
        p_match = similarity + (1 - similarity) * 2.0**-self.bits
        cdf = 0.0
        for matches in range(self.minima):
            mismatches = self.minima - matches
            cdf += (
                math.comb(self.minima, matches)
                * p_match**matches
                * (1 - p_match) ** mismatches
            )
            if cdf > false_negative_rate:
                return self._corrected(matches)
        return 1.0

    def _corrected(self, matches: int | np.ndarray) -> float | np.ndarray:
        p_collision = 2.0**-self.bits
        return (matches / self.minima - p_collision) / (1 - p_collision)

    def _minima(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum per set and hash function, rehashed to randomise its low bits."""
        seeds = mix64(np.arange(1, self.minima + 1, dtype=np.uint64))
        minima = np.zeros((len(sizes), self.minima), np.uint64)
        non_empty = np.flatnonzero(sizes)
        starts = sizes_to_offsets(sizes)[non_empty]
        permuted = np.empty_like(shingles)
        for column, multiplier in enumerate(seeds.astype(np.uint32) | np.uint32(1)):
            np.multiply(shingles, multiplier, out=permuted)
            minima[non_empty, column] = np.minimum.reduceat(permuted, starts)
        return pair_hashes(seeds, minima)
