"""Sales per country.

The data is skewed towards the home market, so lines are only ever grouped by country, which allows
partial aggregation before the shuffle. Windows run over the aggregated result, one row per country.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.numeric import (
    money_total,
    coalesce_zero,
    percent,
    rounded_ratio,
    stable_sum,
)
from tillwise.operators.cleaning import is_cancelled
from tillwise.operators.frames import create_literal_table, global_window_sum
from tillwise.operators.ranking import ranking_order

HOME_MARKET = "United Kingdom"
OTHER_MARKETS = "All Others"

# Features used for market segmentation.
COUNTRY_FEATURES = (
    "revenue",
    "num_orders",
    "num_customers",
    "product_diversity",
    "cancellation_rate",
    "avg_basket_value",
)


def country_revenue(
    lines: DataFrame, home_market: str = HOME_MARKET, weight: str | None = None
) -> DataFrame:
    """Aggregate revenue, lines and customers per country, ranked with and without the home market."""
    totals = (
        lines.filter("country IS NOT NULL")
        .groupBy("country")
        .agg(
            coalesce_zero(stable_sum("revenue")).alias("revenue"),
            F.expr(f"sum(if(revenue IS NULL, 0, {weight or 1})) AS lines"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )
    rank_window = Window.orderBy(*ranking_order("revenue", "country")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    is_foreign = F.col("country") != home_market
    return totals.withColumns(
        {
            "position": F.row_number().over(rank_window),
            "foreign_position": F.when(
                is_foreign, F.count_if(is_foreign).over(rank_window).cast("int")
            ),
        }
    )


def top_countries(
    countries: DataFrame, n: int = 10, foreign_only: bool = False
) -> DataFrame:
    """Return the top ``n`` rows of ``country_revenue``, optionally excluding the home market."""
    return countries.filter(
        F.col("foreign_position" if foreign_only else "position") <= n
    )


def market_share(countries: DataFrame, n: int = 5) -> DataFrame:
    """Compute revenue shares from ``country_revenue`` for the top ``n`` markets and all others combined."""
    top_market = F.when(F.col("position") <= n, F.struct("position", "country"))
    others_placeholder = create_literal_table(
        countries.sparkSession,
        [(None, 0.0)],
        "leader struct<position: int, country: string>, revenue double",
    )
    markets = (
        countries.select(top_market.alias("leader"), "revenue")
        .union(others_placeholder)
        .groupBy("leader")
        .agg(stable_sum("revenue").alias("revenue"))
    )
    return markets.select(
        F.row_number()
        .over(Window.orderBy(F.asc_nulls_last("leader")))
        .alias("position"),
        F.coalesce("leader.country", F.lit(OTHER_MARKETS)).alias("market"),
        "revenue",
        percent("revenue", global_window_sum("revenue")).alias("share_pct"),
    )


def home_market_share(countries: DataFrame) -> DataFrame:
    """Summarize ``country_revenue`` in a single row with the home market's share and the top foreign market."""
    home_revenue = F.sum(F.when(F.isnull("foreign_position"), F.col("revenue")))
    return countries.agg(
        F.count("*").alias("countries"),
        coalesce_zero(percent(home_revenue, stable_sum("revenue"))).alias(
            "home_share_pct"
        ),
        F.min_by("country", "foreign_position").alias("top_foreign_market"),
        F.min_by("revenue", "foreign_position").alias("top_foreign_revenue"),
    )


def country_features(lines: DataFrame) -> DataFrame:
    """Compute segmentation features per country. Cancellation metrics require uncleaned lines."""
    revenue = money_total("revenue")
    order_count = F.count_distinct("invoice")
    invoiced_line_count = F.count("invoice")
    cancellation_count = F.count_if(is_cancelled())
    return (
        lines.filter("country IS NOT NULL")
        .groupBy("country")
        .agg(
            invoiced_line_count.alias("total_rows"),
            cancellation_count.alias("num_cancellations"),
            revenue.cast("double").alias("revenue"),
            order_count.alias("num_orders"),
            F.count_distinct("customer_id").alias("num_customers"),
            F.count_distinct("stock_code").alias("product_diversity"),
            rounded_ratio(cancellation_count, invoiced_line_count, 4).alias(
                "cancellation_rate"
            ),
            rounded_ratio(revenue, order_count, 2).alias("avg_basket_value"),
        )
    )
