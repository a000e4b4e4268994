"""Daily time series queries at shop, country and product level."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import daily, daily_mix
from tillwise.operators.cleaning import filter_sales_including_guests
from tillwise.operators.daily import (
    COUNTRY_KEYS,
    PRODUCT_KEYS,
    SERIES_COLUMNS,
    daily_series,
)
from tillwise.queries import shared_sql as sql
from tillwise.sources.tables import invoice_lines, ledger_lines


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gap-filled, shop-level daily series used as input for forecasting."""
    return daily.with_avg_order_value(daily_series(ledger_lines(spark, data_dir)))


DAILY_METRICS_SQL = f"WITH {sql.daily()} SELECT date, {', '.join(SERIES_COLUMNS)}, avg_order_value FROM daily"


def product_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily series for each product."""
    return daily_series(ledger_lines(spark, data_dir), PRODUCT_KEYS).drop(
        "unique_stockcodes"
    )


PRODUCT_DAILY_METRICS_SQL = f"""
    WITH {sql.daily(sql.NORMALIZED_STOCK_CODE)}
    SELECT k AS stock_code, date, daily_revenue, daily_order_volume, line_count, daily_quantity,
        unique_customers, avg_unit_price
    FROM daily"""


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean daily revenue and orders by day of week, including days the shop was closed."""
    return daily.weekday_profile(daily_series(ledger_lines(spark, data_dir)))


WEEKDAY_PROFILE_SQL = f"""
    WITH {sql.daily()}
    SELECT target, (isodow(date) - 1)::INT AS day_of_week, count(*) AS days, avg(value) AS mean_value
    FROM targets GROUP BY ALL"""


def daily_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both targets with a seven-day moving average and a flag for zero-activity days."""
    return daily.moving_average(daily_series(ledger_lines(spark, data_dir)))


DAILY_MOVING_AVERAGE_SQL = f"""
    WITH {sql.daily()}
    SELECT target, date, value, avg(value) OVER (PARTITION BY target ORDER BY date ROWS 6 PRECEDING) AS moving_avg,
        value = 0 AS is_zero_day
    FROM targets"""


def zero_activity_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dates with no revenue or no orders, to help distinguish closures from missing data."""
    return daily.zero_activity_days(daily_series(ledger_lines(spark, data_dir)))


ZERO_ACTIVITY_DAYS_SQL = (
    f"WITH {sql.daily()} SELECT target, date FROM targets WHERE value = 0"
)


def recent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 60 days of both targets per country, as context for the forecast."""
    recent = daily.recent_daily_series(
        ledger_lines(spark, data_dir), COUNTRY_KEYS, daily.RECENT_DAYS
    )
    return daily.unpivot_targets(recent, COUNTRY_KEYS)


RECENT_HISTORY_SQL = f"WITH {sql.daily('country')} SELECT k AS country, target, date, value FROM targets WHERE age < 60"


def smoothed_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between the moving averages of revenue and order volume per country."""
    return daily.smoothed_correlation(
        daily_series(ledger_lines(spark, data_dir), COUNTRY_KEYS), COUNTRY_KEYS
    )


SMOOTHED_CORRELATION_SQL = f"""
    WITH {sql.daily("country")}
    SELECT k AS country, count(*) AS days, nullif(corr(revenue, orders), 'NaN') AS r
    FROM (
        SELECT k, avg(daily_revenue) OVER week AS revenue, avg(daily_order_volume) OVER week AS orders
        FROM daily WINDOW week AS (PARTITION BY k ORDER BY date ROWS 6 PRECEDING))
    GROUP BY k"""


def daily_line_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily guest share, active hours, line and order sizes and daypart shares from raw sales, including guests."""
    return daily_mix.daily_line_mix(
        filter_sales_including_guests(invoice_lines(spark, data_dir))
    )


DAILY_LINE_MIX_SQL = f"""
    WITH lines AS (
        SELECT DISTINCT {sql.COLUMNS}, quantity * price AS revenue, hour(invoice_ts) AS h FROM invoice_lines
        WHERE invoice_ts IS NOT NULL AND {sql.HAS_POSITIVE_AMOUNTS} AND NOT {sql.IS_CANCELLED})""" + sql.fill_missing_dates(
    """
    SELECT invoice_ts::DATE AS date, avg((customer_id IS NULL)::INT) AS guest_checkout_ratio,
        count(DISTINCT h) AS active_hours_count, avg(revenue) AS revenue_per_line,
        sum(quantity) / nullif(count(DISTINCT invoice), 0) AS quantity_per_order,
        sum(revenue) FILTER (h BETWEEN 6 AND 11) / sum(revenue) AS morning_revenue_share,
        sum(revenue) FILTER (h BETWEEN 12 AND 17) / sum(revenue) AS afternoon_revenue_share
    FROM lines GROUP BY 1""",
    source="lines",
)


def daily_order_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median order value, maximum order value and number of large orders per day."""
    return daily_mix.daily_order_values(ledger_lines(spark, data_dir))


DAILY_ORDER_VALUES_SQL = sql.fill_missing_dates("""
    SELECT date, quantile_cont(value, 0.5) AS median_order_value, max(value) AS max_order_value,
        count(*) FILTER (value > 200) AS large_order_count
    FROM (SELECT invoice_ts::DATE AS date, round(fsum(revenue), 4) AS value
        FROM ledger_lines WHERE invoice IS NOT NULL GROUP BY 1, invoice)
    GROUP BY 1""")


def daily_product_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue concentration across products: the top-five share and Herfindahl index."""
    return daily_mix.daily_product_mix(ledger_lines(spark, data_dir))


def _daily_shares_sql(key: str) -> str:
    return f"""(
        SELECT *, revenue / sum(revenue) OVER (PARTITION BY date) AS share,
            row_number() OVER (PARTITION BY date ORDER BY revenue DESC) AS position
        FROM (SELECT invoice_ts::DATE AS date, {key} AS k, fsum(revenue) AS revenue
            FROM ledger_lines WHERE {key} IS NOT NULL GROUP BY 1, 2))"""


DAILY_PRODUCT_MIX_SQL = sql.fill_missing_dates(f"""
    SELECT date, sum(share) FILTER (position <= 5) AS top_5_product_revenue_share,
        sum(share * share) AS product_herfindahl
    FROM {_daily_shares_sql(sql.NORMALIZED_STOCK_CODE)} GROUP BY 1""")


def daily_country_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the domestic revenue share, number of international markets and top country's share per day."""
    return daily_mix.daily_country_mix(ledger_lines(spark, data_dir))


DAILY_COUNTRY_MIX_SQL = sql.fill_missing_dates(f"""
    SELECT date, sum(share) FILTER (k = 'United Kingdom') AS home_revenue_share,
        count(*) FILTER (k != 'United Kingdom') AS international_country_count,
        max(share) AS top_country_concentration
    FROM {_daily_shares_sql("country")} GROUP BY 1""")


def daily_customer_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the new customer count and returning customer ratio per day."""
    return daily_mix.daily_customer_mix(ledger_lines(spark, data_dir))


DAILY_CUSTOMER_MIX_SQL = sql.fill_missing_dates("""
    SELECT date, count(*) AS unique_customers, count(*) FILTER (is_new) AS new_customer_count,
        avg((NOT is_new)::INT) AS returning_customer_ratio
    FROM (
        SELECT date, date = min(date) OVER (PARTITION BY customer_id) AS is_new
        FROM (SELECT DISTINCT customer_id, invoice_ts::DATE AS date FROM ledger_lines))
    GROUP BY 1""")
