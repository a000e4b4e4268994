"""Sample training data with Spark, and score a corpus in one pass without a shuffle."""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillwise.llm.batches import (
    CHUNK_BYTES,
    batch_udf,
    iter_chunk_slices,
    release_memory,
    value_lengths,
)
from tillwise.llm.expressions import (
    expand_struct,
    apply_preserving_columns,
    coalesce_empty,
)
from tillwise.llm.minhash import (
    VALUES_PER_BAND,
    compute_shingle_sets,
    compute_signatures,
)
from tillwise.llm.toxicity.model import MODEL_SCHEMA, ToxicityModel
from tillwise.llm.toxicity.training import TrainingSettings, train
from tillwise.sources.storage import checkpoint_as_parquet

THRESHOLD = 0.3
# Larger batches contain more repeated words, and each distinct word is scored only once per batch.
BATCH_BYTES = 2**23
COPY_BANDS, COPY_SHINGLE_WORDS = 4, 5


def _sample_labeled_documents(
    documents: DataFrame, document_labels: DataFrame, settings: TrainingSettings
) -> DataFrame:
    """Sample ``text`` and ``toxic`` from the labelled documents with the lowest ``draw`` hash, up to the limits."""
    sample_key = F.xxhash64(F.lit(settings.seed), "doc_id")
    toxic_labels = (
        document_labels.where("toxic").orderBy(sample_key).limit(settings.max_toxic)
    )
    clean_labels = (
        document_labels.where(~F.col("toxic"))
        .orderBy(sample_key)
        .limit(settings.max_clean)
    )
    sampled = (
        documents.select("doc_id", coalesce_empty("text").alias("text"))
        .join(F.broadcast(toxic_labels.union(clean_labels)), "doc_id")
        .where(F.length("text") <= settings.max_chars // 8)
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
    )
    cumulative_chars = F.sum(F.length("text")).over(
        Window.partitionBy("toxic").orderBy(sample_key)
    )
    capped = sampled.withColumn("chars_so_far", cumulative_chars).where(
        F.col("chars_so_far") <= settings.max_chars
    )
    return capped.select("text", "toxic", sample_key.alias("draw"))


def _deduplicate_sample(sample: pa.Table) -> pa.Table:
    """Drop texts that share a MinHash band with an earlier one, so words in near-duplicates do not look predictive."""
    texts = sample["text"].combine_chunks()
    seen_bands = set()
    keep_mask = []
    for chunk in iter_chunk_slices(value_lengths(texts), CHUNK_BYTES):
        signatures = compute_signatures(
            *compute_shingle_sets(texts[chunk], COPY_SHINGLE_WORDS),
            COPY_BANDS * VALUES_PER_BAND
        )
        for bands in signatures.copy("C").view("i8").tolist():
            keep_mask.append(seen_bands.isdisjoint(bands))
            seen_bands.update(bands)
    return sample.filter(pa.array(keep_mask, pa.bool_()))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
) -> ToxicityModel:
    """Fit a model on a sample, limited by ``settings``, of the ``documents`` with a ``toxic`` label of 1 or 0.

    Training runs in a single task, and only the model is collected to the driver. Text is the only feature. Null
    ids and labels are ignored, and a document with conflicting labels counts as toxic. If either class has no
    words, the model predicts the smoothed fraction of toxic labels for every text, or 0.1 if there are no labels.
    """
    document_labels = checkpoint_as_parquet(
        labels.groupBy("doc_id").agg((F.max("toxic") == 1).alias("toxic")).dropna(),
        "toxic-labels",
    )
    n_toxic, n_clean = document_labels.agg(
        F.count_if("toxic"), F.count_if(~F.col("toxic"))
    ).first()
    prior_odds = (n_toxic + 0.1) / (n_clean + 0.9)

    def fit(sample: pa.Table) -> pa.Table:
        sample = _deduplicate_sample(sample.sort_by("draw"))
        model = train(
            sample["text"].combine_chunks(),
            sample["toxic"].to_numpy(),
            prior_odds,
            settings,
        )
        release_memory()
        return pa.Table.from_pylist([model.as_row()], MODEL_SCHEMA)

    model_row = (
        _sample_labeled_documents(documents, document_labels, settings)
        .groupBy()
        .applyInArrow(fit, from_arrow_schema(MODEL_SCHEMA))
        .first()
    )
    return (
        ToxicityModel.from_row(model_row.asDict())
        if model_row
        else ToxicityModel.uninformed(prior_odds)
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, the probability that the whole ``text`` is toxic, and ``predicted``, 1 if ``score >= threshold``.

    A row's score depends only on its text. A null or empty text scores the same as a text with no toxic evidence.
    """
    scored = expand_struct(
        documents,
        F.struct(
            batch_udf(model.score, pa.float64(), BATCH_BYTES)("text").alias("score")
        ),
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Drop the rows that ``score_toxicity`` predicts to be toxic, and return the rest unchanged."""
    added_columns = ["score", "predicted"]
    return apply_preserving_columns(
        documents,
        added_columns,
        lambda df: score_toxicity(df, model, threshold).where("predicted = 0"),
    )
