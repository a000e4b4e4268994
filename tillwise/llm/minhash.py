"""Word shingling, MinHash signatures, and the Bayesian test used to prune candidate pairs."""

from dataclasses import dataclass
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillwise.llm.batches import (
    Words,
    iter_chunk_slices,
    expand_ranges,
    lengths_to_offsets,
)

# Four 16-bit MinHash values per band, so each band packs into a single 64-bit integer.
VALUES_PER_BAND = 4
BANDS_PER_ROUND = 8
# Small enough for a chunk to stay in the CPU cache while all hash functions are applied to it.
SHINGLES_PER_CHUNK = 2**16


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 64-bit shingle hashes of each text, concatenated, and the count per text.

    A shingle is ``width`` consecutive lower-cased words. A shorter text yields one shingle, or none if it has no words.
    """
    vocabulary, indices, word_counts = Words.of(texts)
    lowercased = (
        pc.utf8_lower(vocabulary).cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, lowercased), np.uint64, len(lowercased)
    )
    padding = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    padded = np.insert(
        word_hashes[indices], np.repeat(lengths_to_offsets(word_counts)[1:], padding), 0
    )
    window_hashes = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
    for shift in range(width):
        window_hashes *= np.uint64(0x9E3779B97F4A7C15)
        window_hashes += padded[shift : shift + len(window_hashes)]
    n_windows = np.where(word_counts > 0, word_counts + padding - width + 1, 0)
    shingles = _mix64(
        window_hashes[
            expand_ranges(lengths_to_offsets(word_counts + padding)[:-1], n_windows)
        ]
    )
    offsets = lengths_to_offsets(n_windows)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first_occurrence = np.diff(shingles, prepend=shingles[:1]) != 0
    is_first_occurrence[offsets[:-1][n_windows > 0]] = True
    return shingles[is_first_occurrence], np.diff(
        lengths_to_offsets(is_first_occurrence)[offsets]
    )


def compute_signatures(
    shingles: np.ndarray, counts: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return ``num_hashes`` 16-bit MinHash values for each shingle set, or zeros for an empty set."""
    non_empty = np.flatnonzero(counts)
    offsets = lengths_to_offsets(counts[non_empty])
    multipliers = (
        _mix64(np.arange(1, num_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    min_hashes = np.zeros((num_hashes, len(counts)), np.uint64)
    for chunk in iter_chunk_slices(counts[non_empty], SHINGLES_PER_CHUNK):
        values = shingles[offsets[chunk.start] : offsets[chunk.stop]].astype(np.uint32)
        starts = offsets[chunk] - offsets[chunk.start]
        min_hashes[:, non_empty[chunk]] = [
            np.minimum.reduceat(values * multiplier, starts)
            for multiplier in multipliers
        ]
    return _mix64(min_hashes.T).astype(np.uint16)


@dataclass(frozen=True)
class JaccardSettings:
    """Settings for near-duplicate detection with MinHash LSH.

    Texts are linked when the Jaccard similarity of their ``shingle_words``-word shingles is at least ``threshold``.
    A pair is pruned without verification once its posterior probability of reaching the threshold falls below
    ``tolerance``. The number of bands is chosen so that a pair exactly at the threshold shares no band with
    probability at most ``miss_rate``.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    tolerance: float = 1e-9
    miss_rate: float = 1e-7

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")

    @property
    def bands(self) -> int:
        num_bands = BANDS_PER_ROUND
        while (1 - self.threshold**VALUES_PER_BAND) ** num_bands > self.miss_rate:
            num_bands += BANDS_PER_ROUND
        return num_bands

    def least_agreements(self, num_compared: int) -> int:
        """Return the minimum matches among ``num_compared`` MinHash values for a pair to remain a candidate.

        Under a uniform prior, m matches out of n give the similarity a Beta(m + 1, n - m + 1) posterior. Its mass
        above t equals the probability of at most m successes in n + 1 trials of probability t. See Satuluri and
        Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity Search" (2012).
        """
        trials, (numerator, denominator) = (
            num_compared + 1,
            self.threshold.as_integer_ratio(),
        )
        terms = (
            comb(trials, m) * numerator**m * (denominator - numerator) ** (trials - m)
            for m in range(trials + 1)
        )
        return next(
            m
            for m, total in enumerate(accumulate(terms))
            if total / denominator**trials >= self.tolerance
        )
