"""Cleaning rules that turn raw invoice lines into sales lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.calendar import time_parts
from tillwise.operators.frames import explode_rows
from tillwise.operators.outliers import iqr_fences, iqr_filter, joint_value_counts
from tillwise.schema import LINE_COLUMNS
from tillwise.session import small_tasks
from tillwise.sources.storage import checkpoint

CANCELLATION_PREFIX = "C"
AMOUNT_COLUMNS = ("quantity", "price")
CLEAN_TIME_PARTS = ("year", "month", "day_name", "hour")


def is_cancelled(prefix: str = CANCELLATION_PREFIX) -> Column:
    """Check whether the invoice starts with ``prefix`` (case-sensitive). A null invoice is not cancelled."""
    return F.coalesce(F.startswith("invoice", F.lit(prefix)), F.lit(False))


def has_customer() -> Column:
    return F.isnotnull("customer_id")


def is_positive(columns: Sequence[str] = AMOUNT_COLUMNS) -> Column:
    """Check whether all ``columns`` are non-null and greater than 0."""
    return F.expr(
        " AND ".join(f"`{name}` IS NOT NULL AND `{name}` > 0" for name in columns)
    )


def is_sale() -> Column:
    """Check whether the line passes all row-level cleaning rules."""
    return ~is_cancelled() & has_customer() & is_positive()


def drop_cancellations(
    lines: DataFrame, prefix: str = CANCELLATION_PREFIX
) -> DataFrame:
    return lines.filter(~is_cancelled(prefix))


def drop_duplicates(lines: DataFrame) -> DataFrame:
    """Select and deduplicate the business columns. Partial aggregation collapses duplicates before the shuffle."""
    return lines.select(*LINE_COLUMNS).distinct()


def require_customer(lines: DataFrame) -> DataFrame:
    return lines.filter(has_customer())


def keep_positive(
    lines: DataFrame, columns: Sequence[str] = AMOUNT_COLUMNS
) -> DataFrame:
    return lines.filter(is_positive(columns))


def add_time_parts(
    lines: DataFrame, parts: Sequence[str] = CLEAN_TIME_PARTS
) -> DataFrame:
    return lines.withColumns(time_parts("invoice_ts", *parts))


def add_revenue(lines: DataFrame) -> DataFrame:
    return lines.withColumn("revenue", F.col("quantity") * F.col("price"))


def add_derived_columns(lines: DataFrame) -> DataFrame:
    """Add time parts and revenue, extending the eight business columns to the clean table's thirteen."""
    return add_revenue(add_time_parts(lines))


def deduplicate_with_counts(raw_lines: DataFrame) -> DataFrame:
    """Return one row per distinct line, with its number of occurrences as ``copies``."""
    return raw_lines.groupBy(*LINE_COLUMNS).agg(F.count("*").alias("copies"))


def sales_lines(raw_lines: DataFrame) -> DataFrame:
    """Return distinct, uncancelled lines with a customer and positive amounts. Outliers are not removed.

    Duplicates pass or fail each rule together, so filtering first gives the same result with a smaller shuffle.
    """
    return drop_duplicates(raw_lines.filter(is_sale()))


def filter_sales_including_guests(raw_lines: DataFrame) -> DataFrame:
    """Return distinct, uncancelled lines with positive amounts, including guest sales, and add revenue."""
    return add_revenue(drop_duplicates(keep_positive(drop_cancellations(raw_lines))))


def clean_transactions(raw_lines: DataFrame) -> DataFrame:
    """Build the clean table: sales lines within the quantity and price IQR fences, with derived columns.

    The sales lines are checkpointed so that computing and applying the fences share one deduplication shuffle.
    """
    with small_tasks(raw_lines):
        sales = checkpoint(sales_lines(raw_lines))
    return add_derived_columns(iqr_filter(sales))


def rejected_lines(raw_lines: DataFrame) -> DataFrame:
    """Return the distinct lines removed by cleaning, with a rejection ``reason`` and a count in ``copies``.

    A line has up to two reasons: one for its duplicates and one for the row left after deduplication.
    """
    with small_tasks(raw_lines):
        distinct_lines = checkpoint(deduplicate_with_counts(raw_lines))
    reason = (
        F.when(is_cancelled(), "cancelled")
        .when(~has_customer(), "no_customer")
        .when(~is_positive(), "not_positive")
    )
    for fence in iqr_fences(joint_value_counts(distinct_lines.filter(is_sale()))):
        reason = reason.when(~fence.holds(), f"{fence.column}_outlier")
    duplicate_count = F.when(is_cancelled(), 0).otherwise(F.col("copies") - 1)
    rejections = explode_rows(
        {"reason": F.lit("duplicate"), "copies": duplicate_count},
        {"reason": reason, "copies": F.col("copies") - duplicate_count},
    )
    return distinct_lines.select(*LINE_COLUMNS, rejections).filter(
        "reason IS NOT NULL AND copies > 0"
    )
