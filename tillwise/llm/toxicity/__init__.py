"""Toxicity scoring using a support vector machine with a subsequence string kernel."""

from tillwise.llm.toxicity.model import ToxicityModel
from tillwise.llm.toxicity.scoring import drop_toxic, fit_toxicity, score_toxicity
from tillwise.llm.toxicity.training import TrainingSettings

__all__ = [
    "ToxicityModel",
    "TrainingSettings",
    "drop_toxic",
    "fit_toxicity",
    "score_toxicity",
]
