"""A fitted toxicity model.

The kernel of two sentences is the sum of the string kernel over their pairs of distinct words. A sentence's margin
is therefore a sum over its words, and each distinct word in a batch is compared with the landmarks only once.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa

from tillwise.llm.classifiers import sigmoid
from tillwise.llm.toxicity.kernel import LandmarkIndex
from tillwise.llm.toxicity.sentences import Sentences

# Sentences count as evidence above this score, halfway between the clean-class margin and the decision boundary.
MIN_EVIDENCE_SCORE = -0.5
# Cap the sentences counted per text, or a long enough clean text would accumulate evidence by chance.
MAX_EVIDENCE_SENTENCES = 3

MODEL_SCHEMA = pa.schema(
    {
        "landmarks": pa.list_(pa.string()),
        "weights": pa.list_(pa.float64()),
        "insults": pa.list_(pa.string()),
    }
    | dict.fromkeys(["bias", "slope", "intercept"], pa.float64())
)


@dataclass(frozen=True)
class ToxicityModel:
    """Landmark weights and a bias give sentence margins; a slope and intercept map a text's evidence to log odds."""

    landmarks: LandmarkIndex
    weights: np.ndarray
    bias: float
    slope: float = 0.0
    intercept: float = 0.0
    insults: tuple[str, ...] = ()

    @classmethod
    def uninformed(cls, prior_odds: float) -> "ToxicityModel":
        """Return a baseline model that assigns ``prior_odds`` to every text."""
        return cls(LandmarkIndex([]), np.zeros(0), bias=-1.0, intercept=log(prior_odds))

    @classmethod
    def from_row(cls, row: Mapping) -> "ToxicityModel":
        scalar_params = row["bias"], row["slope"], row["intercept"]
        return cls(
            LandmarkIndex(row["landmarks"]),
            np.array(row["weights"]),
            *scalar_params,
            tuple(row.get("insults", ()))
        )

    def as_row(self) -> dict:
        """Serialise the model as one ``MODEL_SCHEMA`` record for transfer or storage."""
        return vars(self) | {
            "landmarks": self.landmarks.words,
            "weights": self.weights.tolist(),
        }

    def read(self, texts: pa.Array) -> Sentences:
        """Tokenise the texts into sentences, deobfuscating split or padded ``insults``."""
        return Sentences.of(
            texts, LandmarkIndex(list(self.insults)) if self.insults else None
        )

    def word_scores(self, sentences: Sentences) -> np.ndarray:
        """Return each vocabulary word's contribution to a sentence's margin."""
        return self.landmarks.weighted_kernel(sentences.vocabulary, self.weights)

    def evidence(
        self, sentences: Sentences, word_scores: np.ndarray, n_texts: int
    ) -> np.ndarray:
        """Return the L2 norm of each text's top margins in excess of ``MIN_EVIDENCE_SCORE``.

        Other sentences neither raise nor dilute the result. Sentences with the same top-scoring word are
        deduplicated, so repeating "lose" ten times does not bring the score closer to that of "loser".
        """
        excess_margins = (
            self.bias + sentences.combine(np.add, word_scores) - MIN_EVIDENCE_SCORE
        )
        max_word_scores = sentences.combine(np.maximum, word_scores)
        candidates = np.flatnonzero(excess_margins > 0)
        ranked = candidates[
            np.lexsort((-excess_margins[candidates], sentences.texts[candidates]))
        ]
        _, first_indices = np.unique(
            np.column_stack([sentences.texts[ranked], max_word_scores[ranked]]),
            axis=0,
            return_index=True,
        )
        ranked = ranked[np.sort(first_indices)]
        text_ids = sentences.texts[ranked]
        top_sentences = ranked[
            np.arange(len(text_ids)) - np.searchsorted(text_ids, text_ids)
            < MAX_EVIDENCE_SENTENCES
        ]
        return np.sqrt(
            np.bincount(
                sentences.texts[top_sentences],
                excess_margins[top_sentences] ** 2,
                n_texts,
            )
        )

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        sentences = self.read(texts)
        evidence = self.evidence(sentences, self.word_scores(sentences), len(texts))
        return pa.array(sigmoid(self.slope * evidence + self.intercept))
