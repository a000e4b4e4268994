"""Daily sales mix metrics. All results are gap-filled, with 0 on days without lines."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.numeric import (
    MONEY_DECIMALS,
    safe_divide,
    stable_sum,
    money_sort_key,
)
from tillwise.operators.daily import (
    daily_series,
    prepare_daily_lines,
    fill_missing_dates,
)
from tillwise.operators.markets import HOME_MARKET
from tillwise.operators.quantiles import exact_quantiles
from tillwise.operators.ranking import top_n_per_group
from tillwise.sources.storage import checkpoint

LARGE_ORDER_VALUE = 200.0
# Inclusive hour range of each daypart.
DAY_PARTS = {"morning": (6, 11), "afternoon": (12, 17)}


def _revenue_if(condition: Column) -> Column:
    return F.when(condition, F.col("revenue"))


def _daily_revenue_by(lines: DataFrame, key: str) -> DataFrame:
    """Sum revenue per date and key. Null keys are kept with null revenue so that their dates are preserved."""
    revenue = F.when(F.isnotnull(key), stable_sum("revenue"))
    return prepare_daily_lines(lines).groupBy("date", key).agg(revenue.alias("revenue"))


def daily_line_mix(lines: DataFrame) -> DataFrame:
    """Compute daily guest share, active hours, average line and order sizes, and revenue share by daypart."""
    hour = F.hour("invoice_ts")
    revenue = stable_sum("revenue")
    daypart_revenue = {
        part: _revenue_if(hour.between(*hours)) for part, hours in DAY_PARTS.items()
    }
    daily_metrics = (
        prepare_daily_lines(lines)
        .withColumns(daypart_revenue)
        .groupBy("date")
        .agg(
            safe_divide(F.count_if(F.isnull("customer_id")), F.count("*")).alias(
                "guest_checkout_ratio"
            ),
            F.expr(
                "bigint(bit_count(bit_or(shiftleft(1, hour(invoice_ts))))) AS active_hours_count"
            ),
            safe_divide(revenue, F.count("*")).alias("revenue_per_line"),
            safe_divide(F.sum("quantity"), F.count_distinct("invoice")).alias(
                "quantity_per_order"
            ),
            *(
                safe_divide(stable_sum(part), revenue).alias(f"{part}_revenue_share")
                for part in daypart_revenue
            ),
        )
    )
    return fill_missing_dates(daily_metrics)


def daily_order_values(
    lines: DataFrame, large_order_threshold: float = LARGE_ORDER_VALUE
) -> DataFrame:
    """Compute each day's exact median and maximum order value, and the count above ``large_order_threshold``."""
    order_value = (money_sort_key("revenue") / 10**MONEY_DECIMALS).alias("value")
    orders = _daily_revenue_by(lines, "invoice")
    value_counts = checkpoint(
        orders.groupBy("date", order_value).agg(F.count("*").alias("rows"))
    )
    medians = exact_quantiles(
        value_counts.dropna(), ["date"], {"median_order_value": 0.5}
    ).drop("n")
    large_order_stats = value_counts.groupBy("date").agg(
        F.max("value").alias("max_order_value"),
        F.sum(F.when(F.col("value") > large_order_threshold, F.col("rows"))).alias(
            "large_order_count"
        ),
    )
    return fill_missing_dates(medians.join(large_order_stats, "date", "right"))


def daily_product_mix(lines: DataFrame, n: int = 5) -> DataFrame:
    """Compute each day's top-``n`` product revenue share and the Herfindahl index across all products."""
    products = _daily_revenue_by(lines, "stock_code").withColumn(
        "squared", F.pow("revenue", 2)
    )
    totals = products.groupBy("date").agg(
        stable_sum("revenue").alias("total"), stable_sum("squared").alias("squares")
    )
    top_products = top_n_per_group(products, ["date"], n, [F.desc("revenue")])
    top_revenue = top_products.groupBy("date").agg(
        stable_sum("revenue").alias("leading")
    )
    daily_metrics = totals.join(top_revenue, "date").select(
        "date",
        safe_divide("leading", "total").alias(f"top_{n}_product_revenue_share"),
        safe_divide("squares", F.pow("total", 2)).alias("product_herfindahl"),
    )
    return fill_missing_dates(daily_metrics)


def daily_country_mix(lines: DataFrame, home_market: str = HOME_MARKET) -> DataFrame:
    """Compute the daily home market revenue share, foreign market count and top country's revenue share."""
    is_home_market = F.col("country") == home_market
    total_revenue = stable_sum("revenue")
    daily_metrics = (
        _daily_revenue_by(lines, "country")
        .groupBy("date")
        .agg(
            safe_divide(F.max(_revenue_if(is_home_market)), total_revenue).alias(
                "home_revenue_share"
            ),
            F.count_if(~is_home_market).alias("international_country_count"),
            safe_divide(F.max("revenue"), total_revenue).alias(
                "top_country_concentration"
            ),
        )
    )
    return fill_missing_dates(daily_metrics)


def daily_customer_mix(lines: DataFrame) -> DataFrame:
    """Compute daily unique customers, new customers and the returning customer ratio."""
    dated_lines = prepare_daily_lines(lines)
    active_counts = dated_lines.groupBy("date").agg(
        F.count_distinct("customer_id").alias("unique_customers")
    )
    first_purchases = (
        prepare_daily_lines(lines, ["customer_id"])
        .groupBy("customer_id")
        .agg(F.min("date").alias("date"))
    )
    new_counts = first_purchases.groupBy("date").agg(
        F.count("*").alias("new_customer_count")
    )
    returning_count = F.col("unique_customers") - F.col("new_customer_count")
    daily_metrics = fill_missing_dates(active_counts.join(new_counts, "date", "left"))
    return daily_metrics.withColumn(
        "returning_customer_ratio", safe_divide(returning_count, "unique_customers")
    )


def extended_daily_series(lines: DataFrame) -> DataFrame:
    """Join the seven base daily metrics with the sixteen sales mix metrics on date."""
    metric_dfs = [
        daily_series(lines),
        daily_line_mix(lines),
        daily_order_values(lines),
        daily_product_mix(lines),
        daily_country_mix(lines),
        daily_customer_mix(lines).drop("unique_customers"),
    ]
    return reduce(lambda left, right: left.join(right, "date"), metric_dfs)
