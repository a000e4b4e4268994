"""Fit the toxicity model on a sample of labelled texts.

Labels apply to whole texts, but most sentences in a toxic text are harmless, so sentence labels are derived first.
Every sentence of a clean text is negative. In a toxic text, the positives are the highest-scoring sentence and any
that contain a word associated with toxicity in the sample; the rest are unused. A single-sentence text therefore
keeps its label.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain, compress
from math import log
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwise.llm.batches import iter_chunk_slices, expand_ranges, lengths_to_offsets
from tillwise.llm.classifiers import fit_platt, fit_svm
from tillwise.llm.toxicity.kernel import LandmarkIndex
from tillwise.llm.toxicity.model import ToxicityModel
from tillwise.llm.toxicity.readings import MIN_SIMILARITY
from tillwise.llm.toxicity.sentences import Sentences, distinct_pairs

# Words are also scored by their stems (prefixes) of these lengths, since insults have many inflected forms.
STEM_LENGTHS = (4, 5, 6, 7)
CONFIDENCE_Z = 2.5
SENTENCES_PER_PASS = 5000
MINING_PASSES = 3
# Data augmentation: misspelt insults added as one-word toxic sentences, as a fraction of the real positives.
OBFUSCATED_FRACTION = 0.25
WORDS_PER_CHUNK = 2**14


@dataclass(frozen=True)
class TrainingSettings:
    """The sample is capped at ``max_toxic`` and ``max_clean`` untruncated texts, and ``max_chars`` per class."""

    max_toxic: int = 1500
    max_clean: int = 3000
    max_chars: int = 8_000_000
    landmarks: int = 512
    cost: float = 1.0
    seed: int = 0


def _toxic_rate_lower_bound(
    keys: np.ndarray, text_ids: np.ndarray, is_toxic: np.ndarray, n_keys: int
) -> np.ndarray:
    """Return, per key, the Wilson lower bound on the fraction of texts containing it that are toxic."""
    pair_keys, pair_text_ids = distinct_pairs(keys, text_ids)
    n_texts = np.maximum(np.bincount(pair_keys, minlength=n_keys), 1)
    n_toxic = np.bincount(pair_keys, is_toxic[pair_text_ids], n_keys)
    z = CONFIDENCE_Z
    return (
        n_toxic
        + z**2 / 2
        - z * np.sqrt(n_toxic * (n_texts - n_toxic) / n_texts + z**2 / 4)
    ) / (n_texts + z**2)


def _score_word_toxicity(sentences: Sentences, is_toxic: np.ndarray) -> np.ndarray:
    """Score each word by the highest toxic-rate lower bound among the word and its stems."""
    word_ids, text_ids = distinct_pairs(
        sentences.words, np.repeat(sentences.texts, sentences.lengths)
    )
    scores = _toxic_rate_lower_bound(
        word_ids, text_ids, is_toxic, len(sentences.vocabulary)
    )
    for length in STEM_LENGTHS:
        stem_ids = (
            pc.utf8_slice_codeunits(sentences.vocabulary, 0, length)
            .dictionary_encode()
            .indices.to_numpy()
        )
        scores = np.maximum(
            scores,
            _toxic_rate_lower_bound(
                stem_ids[word_ids], text_ids, is_toxic, len(stem_ids)
            )[stem_ids],
        )
    return scores


def _mine_toxic_sentences(
    sentences: Sentences, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the sentences labelled toxic, and how often each word triggered that label."""
    word_toxicity = _score_word_toxicity(sentences, is_toxic)
    sentence_scores = sentences.combine(np.maximum, word_toxicity)
    max_score_per_text = np.zeros(len(is_toxic))
    np.maximum.at(max_score_per_text, sentences.texts, sentence_scores)
    thresholds = np.where(
        is_toxic, np.minimum(max_score_per_text, (1 + is_toxic.mean()) / 2), np.inf
    )[sentences.texts]
    trigger_word_ids = sentences.words[
        word_toxicity[sentences.words] >= np.repeat(thresholds, sentences.lengths)
    ]
    return np.flatnonzero(sentence_scores >= thresholds), np.bincount(
        trigger_word_ids, minlength=len(word_toxicity)
    )


def _iter_sentence_kernels(
    sentences: Sentences, sentence_ids: np.ndarray, landmarks: LandmarkIndex
) -> Iterator[np.ndarray]:
    """Yield the kernel matrix between the selected sentences and the landmarks, in chunks of rows."""
    lengths = sentences.lengths[sentence_ids]
    for chunk in iter_chunk_slices(lengths, WORDS_PER_CHUNK):
        word_ids = sentences.words[
            expand_ranges(sentences.starts[sentence_ids[chunk]], lengths[chunk])
        ]
        unique_word_ids, inverse = np.unique(word_ids, return_inverse=True)
        word_kernels = landmarks.kernel(sentences.vocabulary.take(unique_word_ids))
        yield np.array(
            [
                word_kernels[indices].sum(axis=0)
                for indices in np.split(
                    inverse, lengths_to_offsets(lengths[chunk])[1:-1]
                )
            ]
        )


def _fit_sentence_svm(
    landmarks: LandmarkIndex,
    sentences: Sentences,
    positives: np.ndarray,
    negatives: np.ndarray,
    obfuscated_words: pa.Array,
    cost: float,
) -> ToxicityModel:
    """Fit an SVM that separates toxic sentences and obfuscated insults from clean sentences."""
    feature_map = landmarks.nystroem_map().astype(np.float32)
    kernels = chain(
        [landmarks.kernel(obfuscated_words)],
        _iter_sentence_kernels(sentences, np.append(positives, negatives), landmarks),
    )
    is_toxic = np.repeat(
        [True, False], [len(obfuscated_words) + len(positives), len(negatives)]
    )
    weights, bias = fit_svm(
        np.concatenate([rows @ feature_map for rows in kernels]), is_toxic, cost
    )
    return ToxicityModel(landmarks, feature_map @ weights, bias)


def _top_scoring_words(sentences: Sentences, scores: np.ndarray, n: int) -> list[str]:
    top_ids = np.argsort(-scores, kind="stable")[:n]
    return sentences.vocabulary.take(top_ids[scores[top_ids] > 0]).to_pylist()


def _generate_obfuscated_words(
    sentences: Sentences, trigger_counts: np.ndarray, n: int, rng: np.random.Generator
) -> pa.Array:
    """Sample ``n`` words weighted by ``trigger_counts``, and double or insert one letter in each."""

    def obfuscate(word: str) -> str:
        position = rng.integers(len(word) + 1)
        return (
            word[:position]
            + rng.choice(
                [word[position - 1 : position], rng.choice(list(ascii_lowercase))]
            )
            + word[position:]
        )

    sampled_words = sentences.vocabulary.take(
        rng.choice(len(trigger_counts), n, p=trigger_counts / trigger_counts.sum())
    )
    return pa.array(map(obfuscate, sampled_words.to_pylist()), pa.string())


def _select_toxic_terms(model: ToxicityModel, clean_texts: pa.Array) -> tuple[str, ...]:
    """Select landmarks that are toxic on their own, excluding those that deobfuscation adds to ``clean_texts``."""
    words = pa.array(model.landmarks.words, pa.string())
    candidates = LandmarkIndex(
        words.filter(
            model.bias + model.landmarks.weighted_kernel(words, model.weights) > 0
        ).to_pylist()
    )

    def count_matches(sentences: Sentences) -> np.ndarray:
        similar_ids = np.flatnonzero(
            candidates.likeness(sentences.vocabulary, MIN_SIMILARITY)
        )
        word_counts = np.bincount(sentences.words, minlength=len(sentences.vocabulary))
        return word_counts[similar_ids] @ (
            candidates.kernel(sentences.vocabulary.take(similar_ids)) >= MIN_SIMILARITY
        )

    return tuple(
        compress(
            candidates.words,
            count_matches(Sentences.of(clean_texts, candidates))
            <= count_matches(Sentences.of(clean_texts)),
        )
    )


def train(
    texts: pa.Array, is_toxic: np.ndarray, prior_odds: float, settings: TrainingSettings
) -> ToxicityModel:
    """Fit the model on a sample, using the corpus's ``prior_odds`` of toxicity to correct for stratified sampling.

    Half of the landmarks are the words that most often trigger a toxic label. An initial SVM then identifies similar
    words in clean texts, which become the other half. Clean sentences far outnumber toxic ones, so each pass adds
    only the hard negatives: the clean sentences that the previous SVM scored highest.
    """
    sentences = Sentences.of(texts)
    is_clean_sentence = ~is_toxic[sentences.texts]
    if is_clean_sentence.all() or not is_clean_sentence.any():
        return ToxicityModel.uninformed(prior_odds)
    positives, trigger_counts = _mine_toxic_sentences(sentences, is_toxic)
    clean_word_counts = np.bincount(
        sentences.words[np.repeat(is_clean_sentence, sentences.lengths)],
        minlength=len(trigger_counts),
    )
    landmark_words = _top_scoring_words(
        sentences, trigger_counts, settings.landmarks // 2
    )
    rng = np.random.default_rng(settings.seed)
    positives = rng.permutation(positives)[:SENTENCES_PER_PASS]
    negatives = rng.permutation(np.flatnonzero(is_clean_sentence))[:SENTENCES_PER_PASS]
    obfuscated_words = _generate_obfuscated_words(
        sentences, trigger_counts, round(OBFUSCATED_FRACTION * len(positives)), rng
    )
    for remaining_passes in reversed(range(MINING_PASSES)):
        model = _fit_sentence_svm(
            LandmarkIndex(landmark_words),
            sentences,
            positives,
            negatives,
            obfuscated_words,
            settings.cost,
        )
        word_scores = model.word_scores(sentences)
        if remaining_passes:
            margins = model.bias + sentences.combine(np.add, word_scores)
            false_positive_scores = np.maximum(word_scores, 0) ** 4 * clean_word_counts
            false_positive_scores[
                pc.index_in(
                    pa.array(landmark_words, pa.string()), sentences.vocabulary
                ).to_numpy()
            ] = 0
            landmark_words = landmark_words + _top_scoring_words(
                sentences,
                false_positive_scores,
                (settings.landmarks - len(landmark_words)) // remaining_passes,
            )
            hard_negatives = np.flatnonzero(is_clean_sentence & (margins > -1))
            negatives = np.union1d(
                negatives,
                hard_negatives[
                    np.argsort(-margins[hard_negatives])[:SENTENCES_PER_PASS]
                ],
            )
    model = replace(model, insults=_select_toxic_terms(model, texts.filter(~is_toxic)))
    deobfuscated_sentences = model.read(texts)
    slope, intercept = fit_platt(
        model.evidence(
            deobfuscated_sentences,
            model.word_scores(deobfuscated_sentences),
            len(texts),
        ),
        is_toxic,
    )
    return replace(
        model,
        slope=slope,
        intercept=intercept + log(prior_odds * (~is_toxic).sum() / is_toxic.sum()),
    )
