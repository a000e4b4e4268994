"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes the Spark session, the previous stage's output and the corpus table directory. Its result is
checkpointed as Parquet on shared storage, so losing an executor never recomputes an earlier stage. All stages
except the last preserve their input columns. Each stage handles nulls, empty texts and duplicate rows the same
way as its underlying operator, and all stages accept empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import queries
from tillwise.llm.jaccard_join import drop_near_duplicates
from tillwise.llm.mixing import mix_sources
from tillwise.llm.pieces import encode_pieces
from tillwise.llm.pii import redact
from tillwise.llm.tables import read_corpus_table
from tillwise.llm.toxicity import drop_toxic
from tillwise.session import session_builder
from tillwise.sources.storage import checkpoint_as_parquet
from tillwise.sources.tables import write_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in ``sf_dir``. Null and empty texts are kept."""
    return drop_toxic(docs, queries.production_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest ID per near-duplicate cluster. Rows with a null ID or no words are kept."""
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders in every row and recompute ``n_chars``. Null texts stay null."""
    return redact(docs, queries.production_span_model(spark)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample each row up to twice so that every source, including null, approximates its target share of words."""
    return mix_sources(docs, queries.production_mixture())


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``ids``, ``n_tokens`` and ``round_trip``. Null and empty texts produce no token IDs."""
    return encode_pieces(docs, queries.production_piece_model()).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("pii", redact_personal_data),
    ("mixing", mix_to_target_weights),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_as_parquet(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a tokenized training mix."
    )
    parser.add_argument(
        "--input",
        required=True,
        help="folder with documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="folder that receives the table training_mix"
    )
    args = parser.parse_args()
    mix_df = write_table(
        run(session_builder().getOrCreate(), args.input), args.output, "training_mix"
    )
    mix_df.groupBy("source").agg(
        F.count("*").alias("rows"), F.sum("n_tokens").alias("tokens")
    ).sort("source").show()


if __name__ == "__main__":
    main()
