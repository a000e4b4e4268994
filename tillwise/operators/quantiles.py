"""Exact quantiles that scale to large tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Order-preserving log-scale buckets, each 0.1% wide. The offset keeps the logarithm of any double positive.
_BUCKET_SQL = (
    "CAST(signum(value) AS BIGINT) * coalesce(floor((ln(abs(value)) + 750) * 1000), 0)"
)


def _contains_rank_sql(rank: str) -> str:
    """Return a SQL predicate testing whether a value or bucket covers ``rank``, given its cumulative count."""
    return f"({rank} >= through - rows AND {rank} < through)"


def _add_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Add ``through`` (the inclusive cumulative row count) and ``n`` (the total row count) per key."""
    window = Window.partitionBy(*keys).orderBy(order_col)
    frame_ends = {"through": Window.currentRow, "n": Window.unboundedFollowing}
    return counts.withColumns(
        {
            name: F.sum("rows").over(window.rowsBetween(Window.unboundedPreceding, end))
            for name, end in frame_ends.items()
        }
    )


def _add_cumulative_counts_near_ranks(
    counts: DataFrame, keys: Sequence[str], ranks: Sequence[str]
) -> DataFrame:
    """Like ``_add_cumulative_counts``, but return only the values in buckets containing one of ``ranks``."""
    bucketed = counts.withColumn("band", F.expr(_BUCKET_SQL))
    bucket_keys = [*keys, "band"]
    bucket_counts = _add_cumulative_counts(
        bucketed.groupBy(bucket_keys).agg(F.sum("rows").alias("rows")), keys, "band"
    )
    target_buckets = bucket_counts.filter(
        " OR ".join(map(_contains_rank_sql, ranks))
    ).selectExpr(*bucket_keys, "through - rows AS before", "n AS total")
    within_bucket = _add_cumulative_counts(
        bucketed.join(target_buckets, bucket_keys), bucket_keys, "value"
    )
    return within_bucket.withColumns(
        {"through": F.expr("before + through"), "n": F.col("total")}
    )


def exact_quantiles(
    counts: DataFrame,
    keys: Sequence[str] = (),
    probabilities: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Return ``n`` and the named quantiles per key, linearly interpolated at position ``p * (n - 1)``.

    ``counts`` must contain the key columns, a non-null ``value`` and its frequency in ``rows``. It is
    read more than once, so pass a materialized DataFrame. The built-in ``percentile`` would collect
    all distinct values of a key into one buffer. This function instead aggregates the counts into
    narrow buckets and sorts only the few buckets that contain a target rank.
    """
    positions = {name: f"({p!r}D * (n - 1))" for name, p in probabilities.items()}
    ranked = _add_cumulative_counts_near_ranks(
        counts,
        keys,
        [func + pos for pos in positions.values() for func in ("floor", "ceil")],
    )

    def build_interpolation_sql(pos: str) -> str:
        lower, upper = (
            f"max(if({_contains_rank_sql(func + pos)}, double(value), NULL))"
            for func in ("floor", "ceil")
        )
        delta = f"({upper} - {lower})"
        fraction = f"max({pos} - floor{pos})"
        # Interpolate from the nearer endpoint, as NumPy does, to keep the result between the two values.
        return f"if({fraction} < 0.5, {lower} + {delta} * {fraction}, {upper} - {delta} * (1 - {fraction}))"

    quantiles = [
        F.expr(build_interpolation_sql(pos)).alias(name)
        for name, pos in positions.items()
    ]
    return ranked.groupBy(*keys).agg(F.max("n").alias("n"), *quantiles)
