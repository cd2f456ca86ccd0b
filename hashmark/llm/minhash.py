"""Shingle sets, their b-bit MinHash signatures (Li and König, 2010), and similarity criteria for both."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hashmark.llm.batches import lengths_to_offsets, run_starts, segment_sums
from hashmark.llm.words import TokenizedTexts

SYMBOL_DTYPE = np.dtype("<u2")
_COLUMNS_PER_CHUNK = 4096
_ROWS_PER_CHUNK = 32


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes in one flat array, plus the per-text offsets.

    A-Z is lowercased. A text with fewer than `width` words yields one shingle, and a text with no words yields none.
    """
    words = TokenizedTexts(pc.ascii_lower(texts))
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    offsets = lengths_to_offsets(counts)
    shingles = np.empty(offsets[-1], dtype=np.uint64)
    shingles[np.repeat(words.counts >= width, counts)] = words.window_hashes(
        words.window_starts(width), width
    )
    for length in range(1, width):
        short_indices = np.flatnonzero(words.counts == length)
        shingles[offsets[short_indices]] = words.window_hashes(
            words.offsets[short_indices], length
        )
    for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:stop].sort()
    is_distinct = run_starts(shingles)
    is_distinct[offsets[:-1][counts > 0]] = True
    return shingles[is_distinct], lengths_to_offsets(segment_sums(is_distinct, offsets))


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, n_hashes: int
) -> np.ndarray:
    """Return one signature per set: the low 16 bits of its minimum under each of `n_hashes` permutations."""
    # The shingles are already hashed, so multiplying by an odd number is a sufficient permutation.
    multipliers = (
        np.random.default_rng(0).integers(1 << 31, size=n_hashes, dtype=np.uint32) * 2
        + 1
    )
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    is_nonempty = offsets[1:] > offsets[:-1]
    starts = offsets[:-1][is_nonempty]
    permuted = np.empty_like(values)
    minima = [
        np.minimum.reduceat(np.multiply(values, multiplier, out=permuted), starts)
        for multiplier in multipliers
    ]
    signatures = np.zeros((len(is_nonempty), n_hashes), dtype=SYMBOL_DTYPE)
    signatures[is_nonempty] = np.transpose(minima)
    return signatures


def hamming_radius(n_hashes: int, similarity: float, false_negative_rate: float) -> int:
    """Return the smallest Hamming radius that misses sets of this `similarity` at no more than the given rate."""
    tail_probability = 0.0
    for radius in range(n_hashes, 0, -1):
        tail_probability += (
            math.comb(n_hashes, radius)
            * (1 - similarity) ** radius
            * similarity ** (n_hashes - radius)
        )
        if tail_probability > false_negative_rate:
            return radius
    return 0


@dataclass(frozen=True)
class HammingCriterion:
    """Match signatures that differ in at most `radius` symbols."""

    radius: int

    def holds(self, left: bytes, right: bytes) -> bool:
        return bool(
            np.count_nonzero(
                np.frombuffer(left, SYMBOL_DTYPE) != np.frombuffer(right, SYMBOL_DTYPE)
            )
            <= self.radius
        )

    def matrix(self, left: Sequence[bytes], right: Sequence[bytes]) -> np.ndarray:
        rows, columns = (
            np.frombuffer(b"".join(side), SYMBOL_DTYPE).reshape(len(side), -1)
            for side in (left, right)
        )
        row_chunks = (
            rows[start : start + _ROWS_PER_CHUNK, None]
            for start in range(0, len(rows), _ROWS_PER_CHUNK)
        )
        return (
            np.concatenate(
                [
                    (chunk != columns).sum(axis=2, dtype=np.uint16)
                    for chunk in row_chunks
                ]
            )
            <= self.radius
        )


@dataclass(frozen=True)
class JaccardCriterion:
    """Match shingle sets whose Jaccard similarity is at least `similarity`, using exact arithmetic."""

    similarity: Fraction

    def holds(self, left: bytes, right: bytes) -> bool:
        merged = np.sort(np.frombuffer(left + right, np.uint64))
        return bool(
            self._enough(np.count_nonzero(merged[1:] == merged[:-1]), len(merged))
        )

    def matrix(self, left: Sequence[bytes], right: Sequence[bytes]) -> np.ndarray:
        """Return pairwise matches, computing intersections as a product of incidence matrices over shared shingles."""
        sets = [*left, *right]
        sizes = np.array([len(packed) // 8 for packed in sets])
        shingles = np.frombuffer(b"".join(sets), np.uint64)
        order = np.argsort(shingles)
        set_indices = np.repeat(np.arange(len(sets)), sizes)[order]
        is_run_start = run_starts(shingles[order])
        starts = np.flatnonzero(is_run_start)
        on_left = set_indices < len(left)
        on_both_sides = np.logical_or.reduceat(
            on_left, starts
        ) & np.logical_or.reduceat(~on_left, starts)
        is_shared = on_both_sides[np.cumsum(is_run_start) - 1]
        set_indices = set_indices[is_shared]
        columns = np.cumsum(is_run_start[is_shared]) - 1
        intersection_sizes = np.zeros((len(left), len(right)), dtype=np.int64)
        for start in range(0, on_both_sides.sum(), _COLUMNS_PER_CHUNK):
            chunk = slice(
                *np.searchsorted(columns, [start, start + _COLUMNS_PER_CHUNK])
            )
            incidence = np.zeros(
                (len(sets), columns[chunk][-1] - start + 1), dtype=np.float32
            )
            incidence[set_indices[chunk], columns[chunk] - start] = 1
            intersection_sizes += (
                incidence[: len(left)] @ incidence[len(left) :].T
            ).astype(np.int64)
        return self._enough(
            intersection_sizes, sizes[: len(left), None] + sizes[len(left) :]
        )

    def _enough(self, intersection_size, total_size):
        return (
            intersection_size * self.similarity.denominator
            >= (total_size - intersection_size) * self.similarity.numerator
        )
