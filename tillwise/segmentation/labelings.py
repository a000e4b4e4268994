"""Profile and compare fitted or manually assigned cluster labels. Rows with a null label are excluded."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.numeric import coalesce_zero, percent
from tillwise.operators.frames import global_window_sum


def member_list(key_col: str) -> Column:
    """Aggregate keys into a comma-separated string in code point order. For low-cardinality keys only, e.g. country."""
    return F.array_join(F.sort_array(F.collect_list(key_col)), ", ")


def cluster_profile(
    df: DataFrame,
    label_cols: Sequence[str],
    features: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Return ``members``, ``share_pct``, the feature means and any extra aggregates for each label."""
    means = [F.avg(name).alias(f"mean_{name}") for name in features]
    profile_df = (
        df.dropna(subset=list(label_cols))
        .groupBy(*label_cols)
        .agg(F.count("*").alias("members"), *means, *extra_aggs)
    )
    share_pct = percent("members", global_window_sum("members")).alias("share_pct")
    return profile_df.select(
        *label_cols, "members", share_pct, *profile_df.columns[len(label_cols) + 1 :]
    )


def adjusted_rand(df: DataFrame, label_col_a: str, label_col_b: str) -> DataFrame:
    """Return one row with the adjusted Rand index (Hubert and Arabie, 1985) of two label columns, or 1 if undefined.

    ``pairs_both``, ``pairs_a`` and ``pairs_b`` count the pairs of ``rows`` that match on both labels, the
    first and the second. They are derived from the contingency table, so pairs are never enumerated.
    """
    contingency_df = (
        df.dropna(subset=[label_col_a, label_col_b])
        .groupBy(label_col_a, label_col_b)
        .count()
    )
    marginals_df = contingency_df.cube(label_col_a, label_col_b).agg(
        F.grouping_id().alias("level"), F.sum("count").alias("n")
    )
    num_pairs = F.expr("CAST(n AS DECIMAL(18, 0)) * (n - 1) / 2")
    grouping_levels = {"pairs_both": 0, "pairs_a": 1, "pairs_b": 2, "pairs_all": 3}
    totals_df = marginals_df.agg(
        coalesce_zero(F.max("n")).alias("rows"),
        *(
            coalesce_zero(F.sum(F.when(F.col("level") == level, num_pairs))).alias(name)
            for name, level in grouping_levels.items()
        ),
    )
    pairs_both, pairs_a, pairs_b, pairs_all = (
        F.col(name).cast("double") for name in grouping_levels
    )
    expected = pairs_a * F.try_divide(pairs_b, pairs_all)
    ari = F.coalesce(
        F.try_divide(pairs_both - expected, (pairs_a + pairs_b) / 2 - expected),
        F.lit(1.0),
    )
    pair_counts = [
        F.col(name).try_cast("long").alias(name)
        for name in ("pairs_both", "pairs_a", "pairs_b")
    ]
    return totals_df.select("rows", *pair_counts, ari.alias("adjusted_rand"))
