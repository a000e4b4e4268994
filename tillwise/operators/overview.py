"""Summary statistics for clean invoice lines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.calendar import (
    hour_label,
    month_label,
    month_start,
    weekday_name,
)
from tillwise.functions.numeric import coalesce_zero, stable_sum
from tillwise.operators.frames import line_count, explode_rows
from tillwise.operators.ranking import top_n_per_group


def dataset_overview(lines: DataFrame, weight: str | None = None) -> DataFrame:
    """Return a single row with counts, date range, total revenue and average invoice value."""
    invoice_count = F.count_distinct("invoice")
    return lines.withColumn(
        "invoiced", F.when(F.isnotnull("invoice"), F.col("revenue"))
    ).agg(
        line_count(weight).alias("lines"),
        invoice_count.alias("invoices"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("stock_code").alias("stock_codes"),
        F.count_distinct("country").alias("countries"),
        F.to_date(F.min("invoice_ts")).alias("first_date"),
        F.to_date(F.max("invoice_ts")).alias("last_date"),
        coalesce_zero(stable_sum("revenue")).alias("total_revenue"),
        F.try_divide(stable_sum("invoiced"), invoice_count).alias("avg_invoice_value"),
    )


def approx_distinct_counts(lines: DataFrame, log2_entries: int = 14) -> DataFrame:
    """Compute line counts, revenue and approximate distinct counts per month and for ``all``.

    Sketches are shuffled instead of raw values. Theta sketches are exact up to ``2**log2_entries`` values;
    beyond that the default has a standard error of 0.8%. Unlike Spark's HLL sketches, their estimate
    does not depend on row order.
    """
    count_columns = {
        "invoices": "invoice",
        "customers": "customer_id",
        "stock_codes": "stock_code",
    }
    # Hash values first: sketches ignore empty strings, which count as a distinct value here.
    sketches = [
        F.theta_sketch_agg(
            F.when(F.isnotnull(column), F.xxhash64(column)), log2_entries
        ).alias(name)
        for name, column in count_columns.items()
    ]
    monthly = lines.groupBy(month_start("invoice_ts").alias("month")).agg(
        F.count("*").alias("lines"), stable_sum("revenue").alias("revenue"), *sketches
    )
    periods = F.explode(F.array_compact(F.array(month_label("month"), F.lit("all"))))
    estimates = [
        F.theta_sketch_estimate(F.theta_union_agg(name, log2_entries)).alias(name)
        for name in count_columns
    ]
    return (
        monthly.withColumn("period", periods)
        .groupBy("period")
        .agg(
            F.sum("lines").alias("lines"),
            stable_sum("revenue").alias("revenue"),
            *estimates,
        )
    )


def category_counts(
    lines: DataFrame, n_countries: int = 10, n_hours: int = 5, weight: str | None = None
) -> DataFrame:
    """Count lines for the top countries in rank order, and for weekdays and the top hours in chronological order."""
    joint_counts = lines.groupBy(
        "country",
        F.weekday("invoice_ts").alias("weekday"),
        F.hour("invoice_ts").alias("hour"),
    ).agg(line_count(weight).alias("count"))
    categories = explode_rows(
        {"category": F.lit("country"), "label": F.col("country"), "slot": F.lit(0)},
        {
            "category": F.lit("weekday"),
            "label": weekday_name("weekday"),
            "slot": F.col("weekday"),
        },
        {"category": F.lit("hour"), "label": hour_label("hour"), "slot": F.col("hour")},
    )
    counts = (
        joint_counts.select(categories, "count")
        .dropna()
        .groupBy("category", "label", "slot")
        .agg(F.sum("count").alias("lines"))
    )
    ranked = top_n_per_group(
        counts,
        ["category"],
        max(n_countries, n_hours, 7),
        [F.desc("lines"), F.asc("label")],
    )
    top_counts = ranked.filter(
        f"position <= CASE category WHEN 'country' THEN {n_countries} WHEN 'hour' THEN {n_hours} ELSE 7 END"
    )
    position = F.row_number().over(
        Window.partitionBy("category").orderBy("slot", "position")
    )
    return top_counts.select("category", "label", position.alias("position"), "lines")
