"""Deobfuscate insults that the kernel cannot match because they are split by a space or heavily padded.

Candidate variants are generated by removing padding from each word and by joining adjacent words. Most variants are
nonsense, so one replaces the original only if it is similar to an insult, and more so than the original words.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwise.llm.batches import iter_chunk_slices, to_code_points, value_lengths
from tillwise.llm.toxicity.kernel import LandmarkIndex

# Minimum kernel similarity for a variant to match an insult. "more on" stays below it against "moron".
MIN_SIMILARITY = 0.5
VOCABULARY_BYTES_PER_CHUNK = 2**19


def _iter_unpadded_variants(words: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield word indices and variants: every second or third letter, runs collapsed, or a repeated letter removed."""
    all_word_ids = np.arange(len(words))
    code_points, lengths = to_code_points(pc.binary_join_element_wise(words, " ", ""))
    for step in (2, 3):
        for start in range(step):
            yield all_word_ids, pc.utf8_slice_codeunits(
                words, start, int(lengths.max()), step
            )
    collapsed = code_points[
        (np.diff(code_points, prepend=0) != 0) | (code_points == ord(" "))
    ]
    yield all_word_ids, pa.array(
        collapsed.tobytes().decode("utf-32-le").split(" ")[:-1], words.type
    )
    keys, counts = np.unique(
        code_points.astype(np.int64) << 32 | np.repeat(all_word_ids, lengths),
        return_counts=True,
    )
    pad_chars, word_ids = np.divmod(keys[counts > 1], 2**32)
    unique_pad_chars, starts = np.unique(pad_chars, return_index=True)
    for pad_char, padded_ids in zip(
        unique_pad_chars.tolist(), np.split(word_ids, starts[1:])
    ):
        yield padded_ids, pc.replace_substring(
            words.take(padded_ids), chr(pad_char), ""
        )


def deobfuscate_insults(
    vocabulary: pa.Array,
    word_ids: np.ndarray,
    is_sentence_end: np.ndarray,
    insults: LandmarkIndex,
) -> tuple[pa.Array, np.ndarray]:
    """Replace padded and split insults with their deobfuscated forms. Words are never joined across sentences."""
    best_similarities = insults.likeness(vocabulary, MIN_SIMILARITY)
    word_mapping = np.arange(len(vocabulary), dtype=word_ids.dtype)
    vocabulary_chunks = [vocabulary]

    def add_to_vocabulary(variants: pa.Array) -> np.ndarray:
        vocabulary_chunks.append(variants)
        return sum(map(len, vocabulary_chunks[:-1])) + np.arange(len(variants))

    for chunk in iter_chunk_slices(
        value_lengths(vocabulary), VOCABULARY_BYTES_PER_CHUNK
    ):
        for padded_ids, variants in _iter_unpadded_variants(vocabulary[chunk]):
            similarities = insults.likeness(variants, MIN_SIMILARITY)
            if len(
                improved := np.flatnonzero(
                    similarities > best_similarities[chunk][padded_ids]
                )
            ):
                replaced_ids = chunk.start + padded_ids[improved]
                best_similarities[replaced_ids], word_mapping[replaced_ids] = (
                    similarities[improved],
                    add_to_vocabulary(variants.take(improved)),
                )

    bigram_starts = np.flatnonzero(~is_sentence_end)
    bigrams = pa.array(
        word_ids[bigram_starts].astype(np.int64) << 32 | word_ids[bigram_starts + 1]
    ).dictionary_encode()
    left, right = np.divmod(bigrams.dictionary.to_numpy(), 2**32)
    bigram_mapping = np.full(len(left), -1, word_ids.dtype)
    lengths = value_lengths(vocabulary)
    for chunk in iter_chunk_slices(
        lengths[left] + lengths[right], VOCABULARY_BYTES_PER_CHUNK
    ):
        joined = pc.binary_join_element_wise(
            vocabulary.take(left[chunk]), vocabulary.take(right[chunk]), ""
        )
        unigram_similarities = np.maximum(
            best_similarities[left[chunk]], best_similarities[right[chunk]]
        )
        improved = np.flatnonzero(
            insults.likeness(joined, MIN_SIMILARITY) > unigram_similarities
        )
        bigram_mapping[chunk.start + improved] = add_to_vocabulary(
            joined.take(improved)
        )

    word_ids = word_mapping[word_ids]
    joined_ids = bigram_mapping[bigrams.indices.to_numpy()]
    for offset in (1, 0):
        word_ids[bigram_starts[joined_ids >= 0] + offset] = joined_ids[joined_ids >= 0]
    merged = pa.concat_arrays(vocabulary_chunks).dictionary_encode()
    return merged.dictionary, merged.indices.to_numpy()[word_ids]
