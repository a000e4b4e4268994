"""Best sellers, price bands and top keywords per product group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.numeric import stable_sum
from tillwise.functions.text import split_upper_words
from tillwise.operators.bands import Band, aggregate_by_band
from tillwise.operators.frames import line_count
from tillwise.operators.ranking import ranking_order, top_n, top_n_per_group

# Unit price bands.
PRICE_BANDS = (
    Band("<£1", 0, 1),
    Band("£1-3", 1, 3),
    Band("£3-5", 3, 5),
    Band("£5-10", 5, 10),
    Band("£10+", 10, 50),
)

# Uninformative tokens excluded from keyword counts.
STOP_WORDS = ("OF", "THE", "AND", "WITH", "A", "IN", "TO", "FOR", "SET", "&", "-")


def top_products(lines: DataFrame, by: str = "revenue", n: int = 10) -> DataFrame:
    """Return the top ``n`` product descriptions by ``revenue`` or ``units``, with both totals."""
    totals = (
        lines.filter("description IS NOT NULL")
        .groupBy("description")
        .agg(stable_sum("revenue").alias("revenue"), F.sum("quantity").alias("units"))
    )
    return top_n(totals, n, ranking_order(by, "description")).select(
        F.lit(by).alias("ranking"), "*"
    )


def best_sellers(lines: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` products by revenue and by units. Both rankings share one scan and one shuffle."""
    return top_products(lines, "revenue", n).union(top_products(lines, "units", n))


def price_bands(
    lines: DataFrame, bands: Sequence[Band] = PRICE_BANDS, weight: str | None = None
) -> DataFrame:
    """Return the line count and revenue per unit price band. Empty bands have null revenue."""
    aggregations = line_count(weight).alias("lines"), stable_sum("revenue").alias(
        "revenue"
    )
    return aggregate_by_band(lines, "price", bands, *aggregations).fillna({"lines": 0})


def top_keywords_per_group(
    products: DataFrame,
    group_col: str,
    n: int = 15,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the ``n`` most frequent words in each group's distinct descriptions, excluding stop words."""
    word_counts = (
        products.select(group_col, "description")
        .dropna()
        .distinct()
        .select(group_col, F.explode(split_upper_words("description")).alias("word"))
        .filter(~F.col("word").isin(list(stop_words)))
        .groupBy(group_col, "word")
        .agg(F.count("*").alias("occurrences"))
    )
    ranked = top_n_per_group(
        word_counts, [group_col], n, [F.desc("occurrences"), F.asc("word")]
    )
    return ranked.select(group_col, "position", "word", "occurrences")
