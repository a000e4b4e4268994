"""Train and calibrate the candidate span classifier, and select a decision threshold per PII kind."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.classifiers import fit_platt, sigmoid
from tillwise.llm.expressions import bind, coalesce_empty
from tillwise.llm.pii.candidates import PII_KINDS, candidates
from tillwise.llm.pii.trees import fit_boosted_trees

# Greater than 1, so no probability can reach it.
UNREACHABLE_THRESHOLD = 2.0


@dataclass(frozen=True)
class SpanModel:
    """The tree ensemble's margin as SQL, its Platt scaling coefficients, and the redaction threshold per kind."""

    margin_sql: str
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def probabilities(self, candidates_col: str) -> Column:
        """Return the PII probability of each candidate in the array column named ``candidates_col``."""
        log_odds = f"{self.slope!r}D * {self.margin_sql.format(features='proposal.features')} + {self.intercept!r}D"
        return F.expr(
            f"transform(`{candidates_col}`, proposal -> 1 / (1 + exp(-({log_odds}))))"
        )

    def threshold(self, kind: Column) -> Column:
        return F.create_map(
            *(F.lit(part) for entry in self.thresholds.items() for part in entry)
        )[kind]


def _select_threshold(
    probabilities: np.ndarray,
    labels: np.ndarray,
    precision: float,
    min_threshold: float,
) -> float:
    """Return the lowest threshold, no less than ``min_threshold``, that achieves the target ``precision``."""
    for cutoff in np.unique(np.maximum(probabilities, min_threshold)).tolist():
        selected_labels = labels[probabilities >= cutoff]
        if len(selected_labels) and selected_labels.mean() >= precision:
            return max(
                min_threshold,
                float(cutoff + probabilities[probabilities < cutoff].max(initial=-1.0))
                / 2,
            )
    return UNREACHABLE_THRESHOLD


def fit_span_model(
    examples: DataFrame,
    precision: float = 0.95,
    min_probability: float = 0.5,
    num_trees: int = 40,
    max_depth: int = 5,
    max_candidates: int = 50_000,
) -> SpanModel:
    """Fit a model on texts with labelled ``spans`` (``start``, ``end``, ``kind``), such as ``synthetic_examples``.

    A candidate is positive if it matches a labelled span exactly, and negative if it overlaps none or has the same
    offsets but a different kind. Partial overlaps are uninformative and are excluded. At most ``max_candidates``,
    sampled by hash, are collected to the driver. Candidates from two thirds of the texts train the trees; the rest
    are held out for calibration and per-kind threshold selection. If a kind cannot reach ``precision`` on the
    holdout set, only its ``certain`` matches are redacted. Raises ``ValueError`` if the examples yield no candidates.
    """
    labelled_spans = F.coalesce("spans", F.array())
    start, end = F.col("start"), F.col("end")
    same_offset_spans = F.filter(
        labelled_spans, lambda span: (span["start"] == start) & (span["end"] == end)
    )
    has_overlap = F.exists(
        labelled_spans, lambda span: (span["start"] < end) & (start < span["end"])
    )
    sample_rows = (
        examples.select(
            F.xxhash64("text").alias("draw"),
            "spans",
            F.inline(bind(coalesce_empty("text"), candidates)),
        )
        .filter(~F.col("certain") & (~has_overlap | (F.size(same_offset_spans) > 0)))
        .select(
            "draw",
            "kind",
            F.array_contains(same_offset_spans["kind"], F.col("kind")).alias("right"),
            "features",
        )
        .orderBy("draw", "kind", "right", "features")
        .limit(max_candidates)
        .collect()
    )
    if not sample_rows:
        raise ValueError("The examples hold nothing to learn from")
    text_hashes, kinds, labels, features = map(np.array, zip(*sample_rows))
    holdout_mask = text_hashes % 3 == 0
    margin_sql, margins = fit_boosted_trees(
        features, labels, ~holdout_mask, num_trees, max_depth
    )
    slope, intercept = fit_platt(margins[holdout_mask], labels[holdout_mask])
    probabilities = sigmoid(slope * margins + intercept)
    kind_masks = [holdout_mask & (kinds == kind) for kind in PII_KINDS]
    thresholds = [
        _select_threshold(probabilities[mask], labels[mask], precision, min_probability)
        for mask in kind_masks
    ]
    return SpanModel(margin_sql, slope, intercept, dict(zip(PII_KINDS, thresholds)))
