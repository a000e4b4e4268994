"""Sales queries by period, product and market."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import markets, periods, products
from tillwise.operators.cleaning import add_revenue
from tillwise.queries import shared_sql as sql
from tillwise.sources.tables import invoice_lines, ledger_lines, read_table


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue and order counts, with a three-month rolling average of revenue."""
    return periods.monthly_trend(ledger_lines(spark, data_dir))


MONTHLY_REVENUE_TREND_SQL = """
    SELECT *, CASE WHEN count(*) OVER recent = 3 THEN avg(revenue) OVER recent END AS rolling_avg,
        avg(revenue) OVER recent AS rolling_avg_partial
    FROM (
        SELECT date_trunc('month', invoice_ts)::DATE AS month_start, fsum(revenue) AS revenue,
            count(DISTINCT invoice) AS orders
        FROM ledger_lines GROUP BY 1)
    WINDOW recent AS (ORDER BY month_start ROWS 2 PRECEDING)"""


def revenue_by_day_and_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by day of week and by hour of day."""
    return periods.revenue_by_day_and_hour(
        periods.period_totals(ledger_lines(spark, data_dir))
    )


REVENUE_BY_DAY_AND_HOUR_SQL = """
    SELECT 'weekday' AS period, slot::INT AS slot, dayname(DATE '2024-01-01' + slot::INT) AS label,
        fsum(revenue) AS revenue
    FROM range(7) AS days(slot) LEFT JOIN ledger_lines ON isodow(invoice_ts) - 1 = slot GROUP BY slot
    UNION ALL
    SELECT 'hour', hour(invoice_ts)::INT, strftime(invoice_ts, '%H'), fsum(revenue) FROM ledger_lines GROUP BY ALL"""


def peak_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest- and lowest-revenue month and weekday, and the highest-revenue hour."""
    return periods.peak_periods(periods.period_totals(ledger_lines(spark, data_dir)))


PEAK_PERIODS_SQL = " UNION ALL ".join(
    f"""(SELECT '{finding}' AS finding, strftime(invoice_ts, '{label_format}') AS label, fsum(revenue) AS revenue
        FROM ledger_lines GROUP BY 2
        ORDER BY round(fsum(revenue), 4) {direction}, min(strftime(invoice_ts, '{tiebreak_format}')) LIMIT 1)"""
    for finding, label_format, tiebreak_format, direction in [
        ("best_month", "%Y-%m", "%Y-%m", "DESC"),
        ("worst_month", "%Y-%m", "%Y-%m", "ASC"),
        ("best_weekday", "%A", "%u", "DESC"),
        ("worst_weekday", "%A", "%u", "ASC"),
        ("best_hour", "%H", "%H", "DESC"),
    ]
)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by revenue and the top 10 by units sold."""
    return products.best_sellers(ledger_lines(spark, data_dir))


TOP_PRODUCTS_SQL = """
    SELECT ranking, row_number() OVER (PARTITION BY ranking ORDER BY round(amount, 4) DESC, description)::INT
        AS position, description, revenue, units
    FROM (
        SELECT *, unnest(['revenue', 'units']) AS ranking, unnest([revenue, units]) AS amount
        FROM (SELECT description, fsum(revenue) AS revenue, sum(quantity)::BIGINT AS units
            FROM ledger_lines WHERE description IS NOT NULL GROUP BY 1))
    QUALIFY position <= 10"""


def price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count and revenue for each unit price band."""
    return products.price_bands(ledger_lines(spark, data_dir))


PRICE_BANDS_SQL = """
    SELECT band_order, band, count(price) AS lines, fsum(revenue) AS revenue
    FROM (VALUES (1, '<£1', 0, 1), (2, '£1-3', 1, 3), (3, '£3-5', 3, 5), (4, '£5-10', 5, 10), (5, '£10+', 10, 50))
        AS bands(band_order, band, lo, hi)
    LEFT JOIN ledger_lines ON price > lo AND price <= hi GROUP BY ALL"""


def range_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most frequent description keywords in each buyer-defined product range."""
    return products.top_keywords_per_group(
        read_table(spark, data_dir, "product_ranges"), "range_name"
    )


RANGE_KEYWORDS_SQL = f"""
    SELECT range_name, row_number() OVER (PARTITION BY range_name ORDER BY count(*) DESC, word)::INT AS position,
        word, count(*) AS occurrences
    FROM (
        SELECT range_name, unnest(string_split_regex(upper(replace(description, 'ß', 'SS')), '{sql.WHITESPACE_REGEX}+')) AS word
        FROM (SELECT DISTINCT * FROM product_ranges WHERE range_name IS NOT NULL))
    WHERE word != '' AND word NOT IN {products.STOP_WORDS}
    GROUP BY range_name, word QUALIFY position <= 15"""


def country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, line count and customer count per country, ranked with and without the home market."""
    return markets.country_revenue(ledger_lines(spark, data_dir))


COUNTRY_REVENUE_SQL = """
    SELECT *, row_number() OVER (ORDER BY round(revenue, 4) DESC, country)::INT AS position,
        CASE WHEN country != 'United Kingdom' THEN row_number() OVER (
            PARTITION BY country = 'United Kingdom' ORDER BY round(revenue, 4) DESC, country)::INT
        END AS foreign_position
    FROM (
        SELECT country, fsum(revenue) AS revenue, count(*) AS lines, count(DISTINCT customer_id) AS customers
        FROM ledger_lines WHERE country IS NOT NULL GROUP BY 1)"""


def top_foreign_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 countries by revenue, excluding the home market."""
    return markets.top_countries(country_revenue(spark, data_dir), foreign_only=True)


TOP_FOREIGN_MARKETS_SQL = (
    f"SELECT * FROM ({COUNTRY_REVENUE_SQL}) WHERE foreign_position <= 10"
)


def market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue share of each of the top five markets and of all others combined."""
    return markets.market_share(country_revenue(spark, data_dir))


MARKET_SHARE_SQL = f"""
    WITH countries AS ({COUNTRY_REVENUE_SQL})
    SELECT *, 100 * revenue / sum(revenue) OVER () AS share_pct
    FROM (
        SELECT position, country AS market, revenue FROM countries WHERE position <= 5
        UNION ALL
        SELECT least(count(*), 5)::INT + 1, 'All Others', coalesce(sum(revenue) FILTER (position > 5), 0)
        FROM countries)"""


def home_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the home market's revenue share and the top foreign market."""
    return markets.home_market_share(country_revenue(spark, data_dir))


HOME_MARKET_SHARE_SQL = f"""
    SELECT count(*) AS countries,
        coalesce(100 * sum(revenue) FILTER (country = 'United Kingdom') / sum(revenue), 0) AS home_share_pct,
        max(country) FILTER (foreign_position = 1) AS top_foreign_market,
        max(revenue) FILTER (foreign_position = 1) AS top_foreign_revenue
    FROM ({COUNTRY_REVENUE_SQL})"""


def country_service_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute service metrics per country from the raw lines, which still include cancellations."""
    return markets.country_features(add_revenue(invoice_lines(spark, data_dir)))


COUNTRY_SERVICE_FEATURES_SQL = sql.country_features(
    "(SELECT *, quantity * price AS revenue FROM invoice_lines)"
)
