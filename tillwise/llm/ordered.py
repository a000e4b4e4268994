"""Skew-tolerant running aggregates and as-of joins, for data where one key may hold most of the rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.sources.storage import checkpoint_as_parquet


def _with_preceding_aggregates(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    value: Column,
    agg_func: Callable[[Column | str], Column],
) -> DataFrame:
    """Aggregate each row's preceding rows with the same key, in two parts: ``in_range`` and ``in_earlier_ranges``.

    Rows are range-partitioned evenly by key and sort order, so a hot key spans many partitions. Only the last key
    of a partition can continue into the next, so just one row per partition has to be carried over. Range bounds
    are sampled, so the partitioned data is checkpointed to ensure that both parts see the same bounds.
    """
    partitioned = checkpoint_as_parquet(
        df.repartitionByRange(key, *order_by).withColumn(
            "range_id", F.spark_partition_id()
        ),
        "ranges",
    )
    carry_over = (
        partitioned.groupBy("range_id", key)
        .agg(agg_func(value).alias("total"))
        .groupBy("range_id")
        .agg(F.max(key).alias(key), F.max_by("total", key).alias("total"))
        .select(
            F.lead("range_id").over(Window.orderBy("range_id")).alias("range_id"),
            key,
            agg_func("total")
            .over(Window.partitionBy(key).orderBy("range_id"))
            .alias("in_earlier_ranges"),
        )
    )
    preceding_window = (
        Window.partitionBy("range_id", key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    joined = partitioned.join(F.broadcast(carry_over), ["range_id", key], "left")
    return joined.withColumn("in_range", agg_func(value).over(preceding_window))


def with_exclusive_cumsum(
    df: DataFrame, key: str, order_by: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows with the same non-null ``key``, sorted by ``order_by``."""
    partial_sums = _with_preceding_aggregates(df, key, order_by, value, F.sum).fillna(
        0, ["in_range", "in_earlier_ranges"]
    )
    return partial_sums.select(
        *df.columns, (F.col("in_earlier_ranges") + F.col("in_range")).alias(output_col)
    )


def with_row_index(
    df: DataFrame, key: str, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a zero-based row index within each non-null ``key``, sorted by ``order_by``."""
    return with_exclusive_cumsum(df, key, order_by, F.lit(1), output_col)


def as_of_join(
    probes: DataFrame,
    history: DataFrame,
    key: str,
    time_col: str,
    strictly_before: bool = False,
) -> DataFrame:
    """Add ``match``: the latest ``history`` row with the same key as of each probe row's time, or null.

    Both DataFrames must have non-null ``key`` and ``time_col`` columns. ``match`` is a struct of all history
    columns except the key; ties on time resolve to the greatest struct. The two sides are merged in time
    order, so the cost is linear regardless of how many history rows a key has.
    """
    value_columns = [name for name in history.columns if name not in (key, time_col)]
    merged = probes.select(
        "*",
        F.lit(not strictly_before).alias("goes_last"),
        F.hash(*probes.columns).alias("scatter"),
    ).unionByName(
        history.select(
            key,
            time_col,
            F.lit(strictly_before).alias("goes_last"),
            F.struct(time_col, *value_columns).alias("entry"),
        ),
        allowMissingColumns=True,
    )
    forward_filled = _with_preceding_aggregates(
        merged, key, [time_col, "goes_last", "scatter"], F.col("entry"), F.max
    )
    match = F.coalesce("in_range", "in_earlier_ranges")
    return forward_filled.filter(F.isnull("entry")).select(
        *probes.columns, match.alias("match")
    )
