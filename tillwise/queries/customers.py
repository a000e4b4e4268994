"""Queries for recency, frequency and monetary value (RFM) and the metrics derived from them."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import customers, rfm
from tillwise.operators.cleaning import clean_transactions
from tillwise.plans import exploration
from tillwise.queries import shared_sql as sql
from tillwise.sources.tables import invoice_lines, ledger_lines


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM metrics per customer, as of the day after the last sale."""
    return rfm.customer_rfm(ledger_lines(spark, data_dir))


CUSTOMER_RFM_SQL = sql.rfm(offset_days=1)
_RFM_VALUES_SQL = sql.unpivot(f"({CUSTOMER_RFM_SQL})", *rfm.RFM_COLUMNS)


def raw_to_customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw lines and build the customer RFM table used for segmentation."""
    return rfm.customer_rfm(
        clean_transactions(invoice_lines(spark, data_dir)), offset_days=0
    )


RAW_TO_CUSTOMER_RFM_SQL = f"WITH {sql.CLEAN_CTES} {sql.rfm(source='clean')}"


def product_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, order frequency and revenue per product description."""
    return rfm.product_rfm(ledger_lines(spark, data_dir))


PRODUCT_RFM_SQL = sql.rfm(
    "description", "(SELECT * FROM ledger_lines WHERE quantity > 0)"
)


def rfm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for the customer RFM metrics."""
    return exploration.rfm_summary(customer_rfm(spark, data_dir))


RFM_SUMMARY_SQL = f"SELECT column_name AS feature, {sql.SUMMARY_STATS} FROM {_RFM_VALUES_SQL} GROUP BY 1"


def product_rfm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for the product RFM metrics."""
    return exploration.rfm_summary(product_rfm(spark, data_dir))


PRODUCT_RFM_SUMMARY_SQL = f"""
    SELECT column_name AS feature, {sql.SUMMARY_STATS} FROM {sql.unpivot(f"({PRODUCT_RFM_SQL})", *rfm.RFM_COLUMNS)} GROUP BY 1"""


def rfm_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 40-bin histogram for each customer RFM metric."""
    return exploration.rfm_histograms(customer_rfm(spark, data_dir))


RFM_HISTOGRAMS_SQL = sql.histograms(_RFM_VALUES_SQL, exploration.RFM_BINS, "customers")


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 customers by revenue and their combined share of total revenue."""
    return customers.top_customers(customer_rfm(spark, data_dir))


_RANKED_CUSTOMERS_SQL = """
    SELECT row_number() OVER (ORDER BY round(fsum(revenue), 4) DESC, customer_id) AS position,
        customer_id, fsum(revenue) AS revenue
    FROM ledger_lines GROUP BY customer_id"""
TOP_CUSTOMERS_SQL = f"""
    SELECT position::INT AS position, customer_id, revenue,
        100 * sum(revenue) OVER () / (SELECT fsum(revenue) FROM ledger_lines) AS joint_share_pct
    FROM ({_RANKED_CUSTOMERS_SQL}) WHERE position <= 20"""


def order_frequency_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize orders per customer and count one-time customers."""
    return customers.order_frequency_stats(customer_rfm(spark, data_dir))


ORDER_FREQUENCY_STATS_SQL = f"""
    SELECT count(*) AS customers, avg(frequency) AS mean_orders, quantile_cont(frequency, 0.5) AS median_orders,
        max(frequency) AS max_orders, count(*) FILTER (frequency = 1) AS one_time_customers,
        100 * one_time_customers / customers AS one_time_pct
    FROM ({CUSTOMER_RFM_SQL})"""


def frequency_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in each of four order frequency buckets."""
    return customers.frequency_segments(customer_rfm(spark, data_dir))


FREQUENCY_SEGMENTS_SQL = f"""
    SELECT segment_order, segment, count(frequency) AS customers,
        100 * count(frequency) / nullif(sum(count(frequency)) OVER (), 0) AS share_pct
    FROM (VALUES (1, '1 order', 1, 1), (2, '2-5 orders', 2, 5), (3, '6-10 orders', 6, 10), (4, '11+ orders', 11, 1e18))
        AS bands(segment_order, segment, lo, hi)
    LEFT JOIN ({CUSTOMER_RFM_SQL}) ON frequency BETWEEN lo AND hi GROUP BY 1, 2"""


def pareto_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative revenue share by customer rank, flagging the first row to reach 80%."""
    return customers.pareto_curve(customer_rfm(spark, data_dir))


PARETO_CURVE_SQL = f"""
    SELECT *, position = min(position) FILTER (cumulative_pct >= 80) OVER () AS is_pareto_point
    FROM (
        SELECT customer_id, position, revenue, 100 * position / count(*) OVER () AS customer_pct,
            100 * sum(revenue) OVER (ORDER BY position) / sum(revenue) OVER () AS cumulative_pct
        FROM ({_RANKED_CUSTOMERS_SQL}))"""


def pareto_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the smallest percentage of customers that accounts for 80% of revenue."""
    return customers.pareto_point(pareto_curve(spark, data_dir))


PARETO_POINT_SQL = f"SELECT min(customer_pct) AS customer_pct FROM ({PARETO_CURVE_SQL}) WHERE is_pareto_point"
