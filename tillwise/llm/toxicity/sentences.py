"""Tokenise texts into sentences of normalised words."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwise.llm.batches import Words, expand_ranges, lengths_to_offsets
from tillwise.llm.toxicity.kernel import LandmarkIndex
from tillwise.llm.toxicity.readings import deobfuscate_insults

# Longer runs of words without sentence-ending punctuation are split into several sentences.
MAX_SENTENCE_WORDS = 32
# A run of at least this many single letters, such as "s p e l l e d", is also treated as one word.
MIN_SPELLED_LETTERS = 4


def distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, deduplicated pairs from two parallel index arrays."""
    keys = first.astype(np.int64)
    keys <<= 32
    keys |= second
    keys.sort()
    unpacked = (
        keys[np.append(True, keys[1:] != keys[:-1])[: len(keys)]]
        .astype("<i8", copy=False)
        .view("<i4")
    )
    return unpacked[1::2], unpacked[::2]


class Sentences(NamedTuple):
    """Each sentence's distinct words as indices into ``vocabulary``, with its start offset and source text index."""

    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    texts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, insults: LandmarkIndex | None = None) -> "Sentences":
        """Tokenise ``texts``, lower-casing words and keeping only letters and digits, so "F.o-o" becomes "foo".

        Split or padded words that resemble the ``insults`` are also deobfuscated.
        """
        raw_vocabulary, token_ids, token_counts = Words.of(
            pc.replace_substring(texts, "\n", ".\n")
        )
        normalised = pc.replace_substring_regex(
            pc.utf8_lower(raw_vocabulary), r"[^\pL\pN]+", ""
        ).dictionary_encode()
        vocabulary, word_ids = _join_spelled_out_words(
            normalised.dictionary, normalised.indices.to_numpy()[token_ids]
        )
        is_sentence_end = pc.match_substring_regex(raw_vocabulary, "[.!?]$").to_numpy(
            zero_copy_only=False
        )[token_ids]
        text_offsets = lengths_to_offsets(token_counts)
        is_sentence_end[text_offsets[1:][token_counts > 0] - 1] = True
        if insults is not None:
            vocabulary, word_ids = deobfuscate_insults(
                vocabulary, word_ids, is_sentence_end, insults
            )
        sentence_offsets = np.append(0, np.flatnonzero(is_sentence_end) + 1)
        segment_counts = -(-np.diff(sentence_offsets) // MAX_SENTENCE_WORDS)
        starts = np.repeat(
            sentence_offsets[:-1], segment_counts
        ) + MAX_SENTENCE_WORDS * expand_ranges(
            np.zeros_like(segment_counts), segment_counts
        )
        sentence_ids, word_ids = distinct_pairs(
            np.repeat(np.arange(len(starts)), np.diff(starts, append=len(word_ids))),
            word_ids,
        )
        text_ids = np.searchsorted(text_offsets, starts, "right") - 1
        return cls(
            vocabulary,
            word_ids,
            np.flatnonzero(np.diff(sentence_ids, prepend=-1)),
            text_ids,
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.starts, append=len(self.words))

    def combine(self, ufunc: np.ufunc, word_values: np.ndarray) -> np.ndarray:
        """Aggregate ``word_values``, one per vocabulary entry, over each sentence with ``ufunc``."""
        return ufunc.reduceat(word_values[self.words], self.starts)


def _join_spelled_out_words(
    vocabulary: pa.Array, word_ids: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Replace the first letter of each spelled-out word with the joined word."""
    is_letter = (pc.utf8_length(vocabulary).to_numpy() == 1)[word_ids]
    runs = np.flatnonzero(np.diff(is_letter, prepend=False, append=False)).reshape(
        -1, 2
    )
    starts, stops = runs[runs[:, 1] - runs[:, 0] >= MIN_SPELLED_LETTERS].T
    letters = vocabulary.take(word_ids[expand_ranges(starts, stops - starts)])
    joined = pc.binary_join(
        pa.ListArray.from_arrays(
            lengths_to_offsets(stops - starts).astype(np.int32), letters
        ),
        "",
    )
    word_ids[starts] = len(vocabulary) + np.arange(len(starts))
    return pa.concat_arrays([vocabulary, joined]), word_ids
