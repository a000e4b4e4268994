"""Exploratory data analysis (EDA) queries over the full ledger."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.plans import exploration
from tillwise.queries import shared_sql as sql
from tillwise.queries.customers import (
    CUSTOMER_RFM_SQL,
    PARETO_POINT_SQL,
    RFM_SUMMARY_SQL,
    TOP_CUSTOMERS_SQL,
)
from tillwise.queries.sales import (
    HOME_MARKET_SHARE_SQL,
    PEAK_PERIODS_SQL,
    TOP_PRODUCTS_SQL,
)
from tillwise.queries.statistics import DATASET_OVERVIEW_SQL
from tillwise.sources.storage import new_checkpoint_path
from tillwise.sources.tables import ledger_lines


def run_exploration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all exploration reports and return the headline metrics."""
    reports = exploration.run_exploration(
        ledger_lines(spark, data_dir), new_checkpoint_path(spark, "exploration")
    )
    return exploration.collect_headline_metrics(reports)


HEADLINE_FIGURES_SQL = f"""
    SELECT 'overview' AS section,
        unnest(['lines', 'revenue', 'invoices', 'customers', 'stock_codes', 'countries']) AS item,
        unnest([lines, total_revenue, invoices, customers, stock_codes, countries]) AS value
    FROM ({DATASET_OVERVIEW_SQL})
    UNION ALL SELECT 'month', strftime(invoice_ts, '%Y-%m'), fsum(revenue) FROM ledger_lines GROUP BY 2
    UNION ALL SELECT 'weekday', dayname(invoice_ts), fsum(revenue) FROM ledger_lines GROUP BY 2
    UNION ALL SELECT 'hour', strftime(invoice_ts, '%H'), fsum(revenue) FROM ledger_lines GROUP BY 2
    UNION ALL SELECT 'top_product', description, revenue FROM ({TOP_PRODUCTS_SQL}) WHERE ranking = 'revenue'
    UNION ALL SELECT 'rfm_mean', feature, mean FROM ({RFM_SUMMARY_SQL})
    UNION ALL SELECT 'pareto', 'customer_pct', customer_pct FROM ({PARETO_POINT_SQL})
    UNION ALL SELECT 'anomaly', 'threshold', {sql.ANOMALY_THRESHOLD}
    UNION ALL SELECT 'anomaly', 'lines', count(*) FROM ledger_lines WHERE revenue > {sql.ANOMALY_THRESHOLD}"""


def key_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return key product, customer, time, market and statistical metrics in a single row."""
    return exploration.key_insights(ledger_lines(spark, data_dir))


KEY_INSIGHTS_SQL = f"""
    WITH peaks AS ({PEAK_PERIODS_SQL}), market AS ({HOME_MARKET_SHARE_SQL})
    SELECT count(DISTINCT stock_code) AS products, count(DISTINCT customer_id) AS customers,
        count(DISTINCT country) AS countries, fsum(revenue) AS total_revenue,
        (SELECT avg(frequency) FROM ({CUSTOMER_RFM_SQL})) AS orders_per_customer,
        (SELECT description FROM ({TOP_PRODUCTS_SQL}) WHERE ranking = 'revenue' AND position = 1) AS top_product,
        (SELECT label || '-01' FROM peaks WHERE finding = 'best_month')::DATE AS peak_month,
        (SELECT label FROM peaks WHERE finding = 'best_weekday') AS peak_weekday,
        (SELECT label FROM peaks WHERE finding = 'best_hour')::INT AS peak_hour,
        (SELECT top_foreign_market FROM market) AS top_foreign_market,
        (SELECT max(joint_share_pct) FROM ({TOP_CUSTOMERS_SQL})) AS top_20_share_pct,
        ({PARETO_POINT_SQL}) AS pareto_customer_pct,
        (SELECT home_share_pct FROM market) AS home_share_pct,
        {sql.ANOMALY_THRESHOLD} AS anomaly_threshold, count(*) FILTER (revenue > {sql.ANOMALY_THRESHOLD}) AS anomalies,
        nullif(corr(quantity, revenue), 'NaN') AS quantity_revenue_r
    FROM ledger_lines"""
