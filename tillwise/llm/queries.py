"""Queries that run the corpus operators with production settings, given a SparkSession and a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.embedding_dedup import cluster_duplicate_embeddings
from tillwise.llm.html_extraction import extract_main_text
from tillwise.llm.jaccard_join import cluster_near_duplicates
from tillwise.llm.mixing import Mixture, cycling_weights, plan_copies
from tillwise.llm.pieces import PieceModel, encode_pieces, load_piece_model
from tillwise.llm.pii import (
    SpanModel,
    find_personal_data,
    fit_span_model,
    synthetic_examples,
)
from tillwise.llm.quality import evaluate_quality
from tillwise.llm.tables import read_corpus_table
from tillwise.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

PIECE_MODEL_FILE = "piece_bpe_32k.model"


def production_mixture() -> Mixture:
    """Return a mixture with source weights cycling 3, 1, 2, a 1.5x corpus budget and at most two epochs per source."""
    return Mixture(cycling_weights(3, 1, 2), budget=1.5, max_repeats=2)


def production_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the 32,000-piece model from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return load_piece_model(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )


def production_span_model(spark: SparkSession) -> SpanModel:
    """Fit the PII span model on synthetic examples, since the corpus tables have no PII labels."""
    return fit_span_model(synthetic_examples(spark))


def _is_holdout() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def production_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the labelled documents, holding out a quarter of them for evaluation."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return fit_toxicity(documents, labels.filter(~_is_holdout()))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and edge count, at a Jaccard threshold of 0.8 over five-word shingles."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's connected component and edge count, at a cosine threshold of 0.98 within its label."""
    return cluster_duplicate_embeddings(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token IDs and whether they decode back to the original text."""
    encoded_df = encode_pieces(
        read_corpus_table(spark, data_dir, "documents"), production_piece_model()
    )
    return encoded_df.select("doc_id", "ids", "n_tokens", "round_trip")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it is in the holdout set."""
    scored_df = score_toxicity(
        read_corpus_table(spark, data_dir, "documents"),
        production_toxicity_model(spark, data_dir),
    )
    return scored_df.select(
        "doc_id", _is_holdout().alias("held_out"), "score", "predicted"
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``certain`` span counts by kind, their SHA-256, and all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
        )

    pii_df = find_personal_data(
        read_corpus_table(spark, data_dir, "documents"), production_span_model(spark)
    )
    certain_spans = F.filter("spans", lambda span: span["certain"])

    def count_certain_spans(kind: str) -> Column:
        return (
            F.size(F.filter(certain_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return pii_df.select(
        "doc_id",
        *map(count_certain_spans, ("email", "ip", "card", "phone")),
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    extracted_df = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    plan_df = plan_copies(
        read_corpus_table(spark, data_dir, "documents"), production_mixture()
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the certified cutoffs for its language."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluate_quality(documents, labels).select(
        "doc_id", *metric_cols, "base_failed", "kept", "broken_rules"
    )
