"""The gap-weighted subsequence kernel of Lodhi et al., "Text Classification using String Kernels" (2002).

Two words are similar if they share three-character subsequences. The characters need not be adjacent, but each
skipped character multiplies the occurrence's weight by ``DECAY``, so "stuxpid" stays close to "stupid".
The start and end of a word count as characters.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwise.llm.batches import (
    iter_chunk_slices,
    to_code_points,
    expand_ranges,
    lengths_to_offsets,
    value_lengths,
)

DECAY = 0.6
MAX_SKIPPED = 2
# The normalised kernel is raised to this power, so that the many unrelated words in a sentence contribute little.
DEGREE = 3

# Each occurrence is bit-packed into one integer: word index, subsequence hash, then number of skipped characters.
SKIP_BITS, HASH_BITS = 2, 44
BYTES_PER_CHUNK = 2**13
# The leading bits of a hash index the lookup table used to compute an upper bound on the kernel.
SLOT_BITS = 16
HASH_FACTORS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def extract_subsequences(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word index, hash and weight of each distinct subsequence. Weights are L2-normalised per word."""
    code_points, lengths = to_code_points(
        pc.binary_join_element_wise("^", words, "$", "")
    )
    first, second, third = code_points * HASH_FACTORS[:, None]
    word_bits = np.repeat(
        np.arange(len(words), dtype=np.uint64) << (HASH_BITS + SKIP_BITS), lengths
    )
    occurrences = []
    for skipped in range(MAX_SKIPPED + 1):
        span = skipped + 2
        positions = np.flatnonzero(word_bits[:-span] == word_bits[span:])
        outer_hash, tag = (
            first[positions] + third[positions + span],
            word_bits[positions] | skipped,
        )
        occurrences += [
            (outer_hash + second[positions + offset]) >> (64 - HASH_BITS) << SKIP_BITS
            | tag
            for offset in range(1, span)
        ]
    sorted_occurrences = np.sort(np.concatenate(occurrences)).view(np.int64)
    starts = np.flatnonzero(np.diff(sorted_occurrences >> SKIP_BITS, prepend=-1))
    weights = np.add.reduceat(
        (DECAY ** np.arange(MAX_SKIPPED + 1))[sorted_occurrences & (2**SKIP_BITS - 1)],
        starts,
    )
    keys = sorted_occurrences[starts] >> SKIP_BITS
    word_ids = keys >> HASH_BITS
    return (
        word_ids,
        keys & (2**HASH_BITS - 1),
        weights / np.sqrt(np.bincount(word_ids, weights**2))[word_ids],
    )


class LandmarkIndex:
    """An inverted index from subsequences to landmark words, for comparing a word with all landmarks at once."""

    def __init__(self, words: list[str]):
        self.words = words
        word_ids, hashes, weights = extract_subsequences(pa.array(words, pa.string()))
        order = np.argsort(hashes, kind="stable")
        unique_hashes, posting_counts = np.unique(hashes, return_counts=True)
        self._word = word_ids[order]
        self._weights = weights[order]
        self._hashes = pa.array(unique_hashes)
        # The last entry is a sentinel for subsequences that occur in no landmark.
        self._starts = lengths_to_offsets(posting_counts)
        self._holders = np.append(posting_counts, 0)
        self._heaviest = np.zeros(2**SLOT_BITS, np.float32)
        np.maximum.at(self._heaviest, hashes >> (HASH_BITS - SLOT_BITS), weights)

    def _rows(self, words: pa.Array) -> Iterator[np.ndarray]:
        n_landmarks = len(self.words)
        yield np.zeros((0, n_landmarks), np.float32)
        for chunk in iter_chunk_slices(value_lengths(words) + 2, BYTES_PER_CHUNK):
            word_ids, hashes, weights = extract_subsequences(words[chunk])
            hash_indices = (
                pc.index_in(hashes, self._hashes)
                .fill_null(len(self._hashes))
                .to_numpy()
            )
            posting_counts = self._holders[hash_indices]
            n_words = chunk.stop - chunk.start
            postings = expand_ranges(self._starts[hash_indices], posting_counts)
            flat_indices = (
                np.repeat(word_ids * n_landmarks, posting_counts) + self._word[postings]
            )
            dot_products = np.bincount(
                flat_indices,
                np.repeat(weights, posting_counts) * self._weights[postings],
                n_words * n_landmarks,
            )
            yield reduce(
                np.multiply,
                [dot_products.astype(np.float32).reshape(n_words, n_landmarks)]
                * DEGREE,
            )

    def kernel(self, words: pa.Array) -> np.ndarray:
        """Return the kernel matrix between ``words`` and the landmarks."""
        return np.concatenate(list(self._rows(words)))

    def weighted_kernel(self, words: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Compute ``kernel(words) @ weights`` without materialising the full matrix.

        Rows are reduced independently because BLAS rounding depends on a row's position in the batch.
        """
        weights = weights.astype(np.float32)
        return np.concatenate(
            [np.einsum("ij,j->i", rows, weights) for rows in self._rows(words)],
            dtype=np.float64,
        )

    def _ceilings(self, words: pa.Array) -> np.ndarray:
        """Return an upper bound on each word's kernel with any landmark, without sorting its subsequences.

        Each subsequence takes its maximum weight over all landmarks, and the norm assumes no subsequence repeats.
        """
        code_points, lengths = to_code_points(
            pc.binary_join_element_wise("^", words, "$", "")
        )
        first, second, third = code_points * HASH_FACTORS[:, None]
        max_contributions = np.zeros(len(code_points), np.float32)
        squared_norms = np.zeros(len(words))
        for skipped in range(MAX_SKIPPED + 1):
            span, weight = skipped + 2, DECAY**skipped
            outer_hash = first[:-span] + third[span:]
            for offset in range(1, span):
                slots = (outer_hash + second[offset : offset - span]) >> (
                    64 - SLOT_BITS
                )
                max_contributions[:-span] += weight * self._heaviest.take(
                    slots.view(np.int64)
                )
            squared_norms += (skipped + 1) * weight**2 * np.maximum(lengths - span, 0)
        return (
            np.add.reduceat(max_contributions, lengths_to_offsets(lengths)[:-1])
            / np.sqrt(np.maximum(squared_norms, 1))
        ) ** DEGREE

    def likeness(self, words: pa.Array, min_similarity: float) -> np.ndarray:
        """Return each word's kernel similarity to its nearest landmark, or 0 if it is below ``min_similarity``."""
        similarities = np.zeros(len(words), np.float32)
        is_candidate = np.zeros(len(words), bool)
        for chunk in iter_chunk_slices(value_lengths(words) + 2, 4 * BYTES_PER_CHUNK):
            is_candidate[chunk] = self._ceilings(words[chunk]) >= min_similarity
        similarities[is_candidate] = np.concatenate(
            [
                rows.max(axis=1, initial=0)
                for rows in self._rows(words.filter(is_candidate))
            ]
        )
        return np.where(similarities >= min_similarity, similarities, 0)

    def nystroem_map(self) -> np.ndarray:
        """Return the Nystroem map from landmark kernel values to features whose dot products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.kernel(pa.array(self.words, pa.string())).astype(np.float64)
        )
        return eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
            eigenvalues[eigenvalues > 1e-4]
        )
