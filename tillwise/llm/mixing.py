"""Mix sources to target weights by systematic sampling.

Within a source, each document gets an interval on the cumulative sum of expected copy counts. The sum is
shifted by one random offset, and a document is emitted once for every integer in its interval. Its copy count
is therefore always the expected count rounded up or down. Documents are ordered from long to short, so the
sampled word count differs from the source's target by at most about one long document.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.expressions import apply_preserving_columns, unique_column_name, words
from tillwise.operators.frames import alias_columns
from tillwise.sources.storage import checkpoint_as_parquet

# Expected copies are fixed-point values in units of 2**-FRACTION_BITS, so prefix sums are exact in any order.
FRACTION_BITS = 24
# Each source is bucketed by size class and hash slice, so no task has to hold more than one bucket at a time.
SIZE_CLASSES_PER_DOUBLING = 16
SLICES_PER_SIZE_CLASS = 2048
BUCKETS_PER_SECTION = 256


@dataclass(frozen=True)
class Mixture:
    """Sampling configuration for a mix of sources.

    ``weight`` is evaluated on a table with one row per source and the columns ``source`` and ``source_size``.
    A total of ``budget`` times the corpus word count is allocated to the sources by weight. Each source is capped
    at ``max_repeats`` times its own word count; any excess is redistributed to the other sources by weight.
    """

    weight: Column
    budget: float = 1.0
    max_repeats: int = 2
    seed: int = 0


def fixed_weights(weights: Mapping[str | None, float]) -> Column:
    """Look up weights by source name. Unlisted sources get a weight of 0."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return F.coalesce(*cases, F.lit(0.0))


def cycling_weights(*weights: float) -> Column:
    """Assign weights round-robin to the sources in code point order, with the null source last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.array(*(F.lit(float(weight)) for weight in weights))[
        source_index % len(weights)
    ]


def compute_source_targets(sources: DataFrame, mixture: Mixture) -> DataFrame:
    """Add ``target``, the number of words to sample, to a table of ``source`` and ``source_size``.

    Uses water-filling: sources reach their cap in order of cap / weight. Assuming the first k are capped gives a
    level, in words per unit of weight, for the rest. The level rises with k as long as that assumption holds, so
    its maximum is the solution.
    """
    weighted = sources.withColumn(
        "weight", F.greatest(mixture.weight.cast("double"), F.lit(0.0))
    ).withColumn(
        "cap",
        F.when(
            F.col("weight") > 0, F.col("source_size") * float(mixture.max_repeats)
        ).otherwise(0.0),
    )
    saturation_window = Window.orderBy(F.try_divide("cap", "weight"), "source")
    full_window = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_preceding(col_name: str) -> Column:
        return F.coalesce(
            F.sum(col_name).over(
                saturation_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0.0),
        )

    remaining_words = F.sum("source_size").over(
        full_window
    ) * mixture.budget - sum_preceding("cap")
    remaining_weight = F.sum("weight").over(full_window) - sum_preceding("weight")
    return weighted.withColumn(
        "level", F.try_divide(remaining_words, remaining_weight)
    ).select(
        "source",
        "source_size",
        F.least("cap", F.max("level").over(full_window) * F.col("weight")).alias(
            "target"
        ),
    )


def _compute_bucket_offsets(
    sized_docs: DataFrame, bucket_col: str, mixture: Mixture
) -> DataFrame:
    """Return each bucket's source size and target, per-document ``step`` and cumulative ``start`` offset."""
    bucket_stats = sized_docs.groupBy(F.col(bucket_col).alias("stretch")).agg(
        *alias_columns(rows=F.count("*"), size=F.sum("size"))
    )
    section = F.expr(
        f"struct(stretch.source, stretch.size_class, stretch.slice div {BUCKETS_PER_SECTION})"
    )
    buckets = checkpoint_as_parquet(bucket_stats, "mix-stretches").withColumn(
        "section", section
    )
    sources = buckets.groupBy("stretch.source").agg(F.sum("size").alias("source_size"))
    targets = checkpoint_as_parquet(
        compute_source_targets(sources, mixture), "mix-targets"
    )
    expected_copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    step = F.round(expected_copies * 2**FRACTION_BITS).cast("long")
    random_offset = F.pmod(
        F.xxhash64(F.lit(mixture.seed), "source"), F.lit(2**FRACTION_BITS)
    )

    def count_preceding_rows(order_col: str, partition_col: str) -> Column:
        return F.sum("rows").over(
            Window.partitionBy(partition_col).orderBy(order_col)
        ) - F.col("rows")

    # Two-level prefix sum (buckets within a section, sections within a source) keeps both windows small.
    sections = (
        buckets.groupBy("section")
        .agg(F.sum("rows").alias("rows"))
        .join(targets, F.col("section.source").eqNullSafe(F.col("source")))
        .withColumns(
            {
                "step": step,
                "start": random_offset
                + count_preceding_rows("section", "source") * step,
            }
        )
        .drop("rows")
    )
    start = F.col("start") + count_preceding_rows("stretch", "section") * F.col("step")
    sampling_params = F.struct("source_size", "target", "step", start.alias("start"))
    return buckets.join(sections, "section").select("stretch", sampling_params)


def plan_copies(documents: DataFrame, mixture: Mixture) -> DataFrame:
    """Add ``size`` (word count), ``source_size``, the source's ``target`` and the number of ``copies`` to emit.

    ``documents`` must have ``doc_id``, ``source`` and ``text``. Every row counts as a document, even if its id is
    null or duplicated. Null is treated as a regular source. A null or empty text has size 0 and is sampled at its
    source's rate; a source with no words or no positive weight gets zero copies. The result depends only on the
    rows and the seed, not on row order or partitioning.
    """
    bucket_col = unique_column_name(documents, "stretch")
    params_col = unique_column_name(documents, "line")
    row_hash = F.xxhash64(F.lit(mixture.seed), "doc_id", "text")
    hash_col = unique_column_name(documents, "draw")
    sized_docs = documents.withColumns(
        {"size": F.size(words("text")).cast("long"), hash_col: row_hash}
    ).withColumn(
        bucket_col,
        F.struct(
            "source",
            (-F.log2(F.col("size") + 1) * SIZE_CLASSES_PER_DOUBLING)
            .cast("int")
            .alias("size_class"),
            F.pmod(hash_col, F.lit(SLICES_PER_SIZE_CLASS)).cast("int").alias("slice"),
        ),
    )
    with_offsets = sized_docs.join(
        _compute_bucket_offsets(sized_docs, bucket_col, mixture).toDF(
            bucket_col, params_col
        ),
        bucket_col,
    )
    step = F.col(params_col)["step"]
    running_window = (
        Window.partitionBy(bucket_col)
        .orderBy(hash_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end = F.col(params_col)["start"] + F.sum(step).over(running_window)
    return with_offsets.withColumns(
        {
            "source_size": F.col(params_col)["source_size"],
            "target": F.col(params_col)["target"],
            "copies": (
                F.shiftright(end, FRACTION_BITS)
                - F.shiftright(end - step, FRACTION_BITS)
            ).cast("int"),
        }
    ).drop(bucket_col, params_col, hash_col)


def mix_sources(documents: DataFrame, mixture: Mixture) -> DataFrame:
    """Return the mixed corpus, emitting each row of ``documents`` unchanged as many times as ``plan_copies`` assigns."""
    exploded_copies = F.explode(F.array_repeat(F.lit(0), "copies"))
    added_columns = ["size", "source_size", "target", "copies"]
    return apply_preserving_columns(
        documents,
        added_columns,
        lambda df: plan_copies(df, mixture).withColumn("copies", exploded_copies),
    )
