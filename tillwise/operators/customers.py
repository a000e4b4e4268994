"""Customer order frequency and revenue concentration. Inputs are customer RFM tables."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.numeric import coalesce_zero, percent, stable_sum
from tillwise.operators.bands import Band, aggregate_by_band
from tillwise.operators.frames import scalar_aggregate, global_window_sum
from tillwise.operators.ranking import ranking_order, top_n, with_running_total

PARETO_SHARE_PCT = 80.0

# Bands for the number of orders per customer.
FREQUENCY_BANDS = (
    Band("1 order", 0, 1),
    Band("2-5 orders", 1, 5),
    Band("6-10 orders", 5, 10),
    Band("11+ orders", 10, math.inf),
)


def _select_customer_revenue(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", F.col("monetary").alias("revenue"))


def top_customers(customers: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` customers by revenue, with their combined share of total revenue on every row."""
    top_df = top_n(
        _select_customer_revenue(customers), n, ranking_order("revenue", "customer_id")
    )
    combined_share = percent(
        global_window_sum("revenue"),
        scalar_aggregate(customers, stable_sum("monetary")),
    )
    return top_df.withColumn("joint_share_pct", combined_share)


def order_frequency_stats(customers: DataFrame) -> DataFrame:
    """Return a single row of summary statistics for orders per customer."""
    # N orders yield at most sqrt(2N) distinct order counts, so the median's aggregation buffer stays small.
    frequency_counts = customers.groupBy("frequency").agg(F.count("*").alias("n"))
    one_time_count = coalesce_zero(F.sum(F.when(F.col("frequency") == 1, F.col("n"))))
    return frequency_counts.agg(
        coalesce_zero(F.sum("n")).alias("customers"),
        F.expr("sum(frequency * n) / sum(n) AS mean_orders"),
        F.percentile("frequency", 0.5, F.col("n")).alias("median_orders"),
        F.max("frequency").alias("max_orders"),
        one_time_count.alias("one_time_customers"),
        percent(one_time_count, F.sum("n")).alias("one_time_pct"),
    )


def frequency_segments(customers: DataFrame) -> DataFrame:
    """Count customers per order frequency band. Customers with no orders are excluded."""
    band_counts = aggregate_by_band(
        customers, "frequency", FREQUENCY_BANDS, F.count("*").alias("customers")
    )
    return band_counts.fillna({"customers": 0}).select(
        F.col("band_order").alias("segment_order"),
        F.col("band").alias("segment"),
        "customers",
        percent("customers", global_window_sum("customers")).alias("share_pct"),
    )


def pareto_curve(
    customers: DataFrame, share_pct: float = PARETO_SHARE_PCT
) -> DataFrame:
    """Compute cumulative revenue share by customer rank, flagging the first row to reach ``share_pct``."""
    # Decimal sums are exact, so each row can recompute the previous running total and only one is flagged.
    decimal_type = "decimal(24, 8)"
    amounts = _select_customer_revenue(customers).withColumn(
        "amount", F.col("revenue").cast(decimal_type)
    )
    ranked = with_running_total(
        amounts, "amount", ranking_order("revenue", "customer_id")
    )

    def percent_of_total(amount: Column) -> Column:
        return percent(
            amount.cast(decimal_type), F.col("grand_total").cast(decimal_type)
        )

    cumulative_pct = percent_of_total(F.col("running_total"))
    previous_pct = percent_of_total(
        F.col("running_total").cast(decimal_type) - F.col("amount")
    )
    return ranked.select(
        "customer_id",
        "position",
        "revenue",
        percent("position", "row_count").alias("customer_pct"),
        cumulative_pct.alias("cumulative_pct"),
        ((cumulative_pct >= share_pct) & (previous_pct < share_pct)).alias(
            "is_pareto_point"
        ),
    )


def pareto_point(curve: DataFrame) -> DataFrame:
    """Return a single row with the percentage of customers at the point flagged by ``pareto_curve``."""
    return curve.filter("is_pareto_point").agg(
        F.min("customer_pct").alias("customer_pct")
    )
