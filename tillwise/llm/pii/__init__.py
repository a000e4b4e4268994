"""Find and redact personal data with SQL expressions alone: patterns propose spans, boosted trees choose."""

from tillwise.llm.pii.examples import synthetic_examples
from tillwise.llm.pii.model import SpanModel, fit_span_model
from tillwise.llm.pii.redaction import find_personal_data, redact

__all__ = [
    "SpanModel",
    "find_personal_data",
    "fit_span_model",
    "redact",
    "synthetic_examples",
]
