"""Top-N rankings and running totals that avoid sorting a large table in a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.numeric import coalesce_zero, money_sort_key
from tillwise.sources.storage import checkpoint


def ranking_order(amount_col: str, key_col: str) -> list[Column]:
    """Return the standard ranking order: amount descending, with ties broken by key ascending."""
    return [money_sort_key(amount_col).desc(), F.asc(key_col)]


def top_n(df: DataFrame, n: int, order_by: Sequence[Column]) -> DataFrame:
    """Return the top ``n`` rows with a 1-based ``position``. Each task emits only its local top ``n``."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], n: int, order_by: Sequence[Column]
) -> DataFrame:
    """Return the top ``n`` rows per group with their ``position``. Spark applies the limit before the shuffle."""
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def with_running_total(
    df: DataFrame, amount_col: str, order_by: Sequence[Column]
) -> DataFrame:
    """Add ``position``, ``running_total``, ``row_count`` and ``grand_total`` columns.

    ``order_by`` must define a total order. Rows are range-partitioned, and each partition's cumulative
    sum is offset by the total of the preceding partitions. Range boundaries are sampled, so the
    checkpoint ensures that both steps see the same partitioning, even after an executor is lost.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*order_by).withColumn("range_id", F.spark_partition_id())
    )
    # One row per shuffle partition, so these windows and the broadcast are bounded.
    preceding_window = Window.orderBy("range_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    full_window = Window.orderBy("range_id").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned.groupBy("range_id")
        .agg(F.count("*").alias("rows"), F.sum(amount_col).alias("total"))
        .select(
            "range_id",
            coalesce_zero(F.sum("rows").over(preceding_window)).alias("rows_before"),
            coalesce_zero(F.sum("total").over(preceding_window)).alias("total_before"),
            F.sum("rows").over(full_window).alias("row_count"),
            F.sum("total").over(full_window).alias("grand_total"),
        )
    )
    partition_window = (
        Window.partitionBy("range_id")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.join(F.broadcast(offsets), "range_id").select(
        *df.columns,
        (F.col("rows_before") + F.row_number().over(partition_window)).alias(
            "position"
        ),
        (F.col("total_before") + F.sum(amount_col).over(partition_window)).alias(
            "running_total"
        ),
        "row_count",
        "grand_total",
    )
