"""Recency, frequency and monetary value (RFM) of customers and products."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.calendar import whole_days
from tillwise.functions.numeric import coalesce_zero, stable_sum
from tillwise.operators.cleaning import keep_positive
from tillwise.operators.frames import scalar_aggregate

RFM_COLUMNS = ("recency", "frequency", "monetary")


def recency(last_ts: Column, as_of: Column, offset_days: int) -> Column:
    """Return the number of whole 24-hour periods from ``last_ts`` to ``as_of``, plus ``offset_days``."""
    return whole_days(last_ts, as_of) + offset_days


def compute_rfm(lines: DataFrame, key_col: str, offset_days: int = 0) -> DataFrame:
    """Compute RFM metrics for each non-null value of ``key_col``.

    Recency is relative to the latest timestamp across all lines, including those with a null key.
    """
    totals = (
        lines.filter(F.isnotnull(key_col))
        .groupBy(key_col)
        .agg(
            F.max("invoice_ts").alias("last_ts"),
            F.count_distinct("invoice").alias("frequency"),
            coalesce_zero(stable_sum("revenue")).alias("monetary"),
        )
    )
    recency_days = recency(
        F.col("last_ts"), scalar_aggregate(lines, F.max("invoice_ts")), offset_days
    )
    return totals.select(
        key_col, recency_days.alias("recency"), "frequency", "monetary"
    )


def customer_rfm(lines: DataFrame, offset_days: int = 1) -> DataFrame:
    """Compute RFM metrics per customer.

    Reports measure recency as of the day after the last sale; segmentation passes an offset of 0.
    """
    return compute_rfm(lines, "customer_id", offset_days)


def product_rfm(lines: DataFrame) -> DataFrame:
    """Compute RFM metrics per product description (not stock code) from lines with a positive quantity."""
    return compute_rfm(keep_positive(lines, ["quantity"]), "description")
