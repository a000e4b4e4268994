"""Select PII spans from each text's candidates and redact them. All operations are row-level and need no shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.expressions import (
    expand_struct,
    bind,
    apply_preserving_columns,
    coalesce_empty,
    prefix_scan,
    unique_column_name,
)
from tillwise.llm.pii.candidates import PII_KINDS, candidates
from tillwise.llm.pii.model import SpanModel

SPAN_FIELDS = ("start", "end", "kind", "certain", "probability")


def _sort_spans(spans: Column, key_fn) -> Column:
    return F.sort_array(
        F.transform(spans, lambda span: F.struct(*key_fn(span), span.alias("span")))
    )["span"]


def _max_end_before(max_ends: Column, i: Column) -> Column:
    return F.coalesce(F.get(max_ends, i - 1), F.lit(0))


def _select_spans(
    candidate_spans: Column, probabilities: Column, model: SpanModel
) -> Column:
    """Keep ``certain`` candidates, plus those that meet their threshold and are not nested in another selected span."""
    scored_spans = F.zip_with(
        candidate_spans,
        probabilities,
        lambda span, probability: F.struct(
            *(span[name].alias(name) for name in SPAN_FIELDS[:-1]),
            F.when(span["certain"], 1.0).otherwise(probability).alias("probability"),
        ),
    )
    accepted_spans = F.filter(
        scored_spans,
        lambda span: span["certain"]
        | (span["probability"] >= model.threshold(span["kind"])),
    )

    def drop_nested_spans(spans: Column) -> Column:
        return bind(
            prefix_scan(spans["end"], F.greatest),
            lambda max_ends: F.filter(
                spans,
                lambda span, i: span["certain"]
                | (span["end"] > _max_end_before(max_ends, i)),
            ),
        )

    selected_spans = bind(
        _sort_spans(
            accepted_spans,
            lambda s: (s["start"], -s["end"], ~s["certain"], -s["probability"]),
        ),
        drop_nested_spans,
    )
    return _sort_spans(
        selected_spans,
        lambda span: (
            span["start"],
            F.array_position(F.lit(list(PII_KINDS)), span["kind"]),
        ),
    )


def find_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Add ``spans``: the ``start``, ``end``, ``kind``, ``certain`` and ``probability`` of the PII found in ``text``.

    Well-formed email addresses, IPv4 addresses, card numbers and international phone numbers are marked ``certain``
    and always included, even if they overlap. The model detects the rest. Spans are sorted by start, then kind;
    model-detected spans with identical offsets are deduplicated by highest probability. Each row's full text is
    scanned independently, and null or empty text has no spans.
    """
    candidates_col = unique_column_name(documents, "proposals")
    candidates_df = documents.withColumn(
        candidates_col, F.explode(F.array(bind(coalesce_empty("text"), candidates)))
    )
    spans = _select_spans(
        F.col(candidates_col), model.probabilities(candidates_col), model
    )
    return expand_struct(candidates_df, F.struct(spans.alias("spans"))).drop(
        candidates_col
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders. Uses a character array because each UTF-8 substring scans from the start."""

    def rebuild_text(characters: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        def build_segment(span: Column, i: Column) -> Column:
            segment_start = _max_end_before(max_ends, i)
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= segment_start,
                F.concat(slice_text(segment_start, span["start"]), placeholder),
            )

        return F.concat_ws(
            "",
            F.transform(spans, build_segment),
            slice_text(F.array_max(max_ends), F.size(characters)),
        )

    running_max_ends = prefix_scan(spans["end"], F.greatest)
    redacted_text = bind(
        F.split(text, ""),
        lambda characters: bind(
            running_max_ends, lambda max_ends: rebuild_text(characters, max_ends)
        ),
    )
    return F.when(F.size(spans) > 0, redacted_text).otherwise(text)


def redact(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Null text, text without PII and all other
    columns are left unchanged.
    """
    redacted_text = _redact_spans(F.col("text"), F.col("spans"))
    return apply_preserving_columns(
        documents,
        ["spans"],
        lambda df: find_personal_data(df, model).withColumn("text", redacted_text),
    )
