"""DuckDB SQL fragments shared across queries."""

from tillwise.schema import LINE_COLUMNS

COLUMNS = ", ".join(LINE_COLUMNS)
IS_CANCELLED = "coalesce(invoice LIKE 'C%', false)"
HAS_POSITIVE_AMOUNTS = "coalesce(quantity > 0 AND price > 0, false)"
TIME_PARTS = """year(invoice_ts)::INT AS year, month(invoice_ts)::INT AS month,
    dayname(invoice_ts) AS day_name, hour(invoice_ts)::INT AS hour"""
WHITESPACE_REGEX = r"[\t-\r\x{85}\p{Z}]"
TRIMMED_STOCK_CODE = (
    f"regexp_replace(stock_code, '^{WHITESPACE_REGEX}+|{WHITESPACE_REGEX}+$', '', 'g')"
)
NORMALIZED_STOCK_CODE = f"CASE WHEN lower({TRIMMED_STOCK_CODE}) NOT IN ('', 'nan', 'none') THEN {TRIMMED_STOCK_CODE} END"
LAST_DATE = "(SELECT max(invoice_ts)::DATE FROM ledger_lines)"
ANOMALY_THRESHOLD = "(SELECT avg(revenue) + 3 * stddev_samp(revenue) FROM ledger_lines)"
ERROR_METRICS = """avg(abs(actual - forecast)) AS mae, sqrt(avg(pow(actual - forecast, 2))) AS rmse,
    CASE WHEN sum(abs(actual)) > 0 THEN 100 * sum(abs(actual - forecast)) / sum(abs(actual))
        WHEN mae = 0 THEN 0 ELSE 'Infinity'::DOUBLE END AS wape"""


def divide_half_even(numerator: str, denominator: str, decimals: int) -> str:
    """Build SQL that divides two integers with half-even rounding, returning 0 for a zero denominator."""
    return f"coalesce(round_even(({numerator}) * {10**decimals} / nullif({denominator}, 0), 0) / {10**decimals}, 0)"


def _iqr_filter_ctes(column: str, source: str, output_cte: str) -> str:
    return f"""
    {column}_fence AS (
        SELECT quantile_cont({column}, 0.25) AS q1, quantile_cont({column}, 0.75) AS q3,
            q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence, count(*) AS rows_in
        FROM {source}),
    {output_cte} AS (
        SELECT * FROM {source} WHERE {column}
        BETWEEN (SELECT lower_fence FROM {column}_fence) AND (SELECT upper_fence FROM {column}_fence))"""


SALES_CTE = f"""
    sales AS (
        SELECT DISTINCT {COLUMNS}, quantity * price AS revenue FROM invoice_lines
        WHERE NOT {IS_CANCELLED} AND customer_id IS NOT NULL AND {HAS_POSITIVE_AMOUNTS})"""
CLEAN_CTES = f"{SALES_CTE}, {_iqr_filter_ctes('quantity', 'sales', 'sized')}, {_iqr_filter_ctes('price', 'sized', 'clean')}"


def rfm(
    key: str = "customer_id", source: str = "ledger_lines", offset_days: int = 0
) -> str:
    return f"""
    SELECT {key},
        date_diff('microsecond', max(invoice_ts), (SELECT max(invoice_ts) FROM {source})) // 86400000000
            + {offset_days} AS recency,
        count(DISTINCT invoice) AS frequency, fsum(revenue) AS monetary
    FROM {source} WHERE {key} IS NOT NULL GROUP BY {key}"""


def country_features(source: str) -> str:
    return f"""
    SELECT country, total_rows, num_cancellations, ten_thousandths / 1e4 AS revenue,
        num_orders, num_customers, product_diversity,
        {divide_half_even("num_cancellations", "total_rows", 4)} AS cancellation_rate,
        {divide_half_even("ten_thousandths", "num_orders * 10000", 2)} AS avg_basket_value
    FROM (
        SELECT country, count(invoice) AS total_rows, count(*) FILTER ({IS_CANCELLED}) AS num_cancellations,
            coalesce(round(fsum(revenue) * 1e4), 0)::BIGINT AS ten_thousandths,
            count(DISTINCT invoice) AS num_orders, count(DISTINCT customer_id) AS num_customers,
            count(DISTINCT stock_code) AS product_diversity
        FROM {source} WHERE country IS NOT NULL GROUP BY country)"""


def unpivot(source: str, *columns: str) -> str:
    """Build a subquery that unpivots ``columns`` into (``column_name``, ``x``) rows, dropping nulls."""
    selects = (
        f"SELECT '{c}' AS column_name, {c}::DOUBLE AS x FROM {source} WHERE {c} IS NOT NULL"
        for c in columns
    )
    return f"({' UNION ALL '.join(selects)})"


SUMMARY_STATS = """count(*) AS n, avg(x) AS mean, stddev_samp(x) AS sd, min(x) AS minimum,
    quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
    max(x) AS maximum"""


def histograms(values_sql: str, bins: int, count_alias: str) -> str:
    return f"""
    WITH ranges AS (
        SELECT column_name, avg(x) AS column_mean,
            min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
        FROM {values_sql} GROUP BY 1),
    filled AS (
        SELECT column_name, least(floor((x - lo) * {bins} / (hi - lo)), {bins - 1})::INT AS bin, count(*) AS n
        FROM {values_sql} JOIN ranges USING (column_name) GROUP BY ALL)
    SELECT column_name, bin, lo + bin * (hi - lo) / {bins} AS lower_edge,
        lo + (bin + 1) * (hi - lo) / {bins} AS upper_edge, coalesce(n, 0) AS {count_alias}, column_mean
    FROM (SELECT *, unnest(range({bins}))::INT AS bin FROM ranges) LEFT JOIN filled USING (column_name, bin)"""


DAILY_MEASURES = f"""
    fsum(revenue) AS daily_revenue, count(DISTINCT invoice)::DOUBLE AS daily_order_volume,
    count(*)::DOUBLE AS line_count, sum(quantity)::DOUBLE AS daily_quantity,
    count(DISTINCT customer_id)::DOUBLE AS unique_customers,
    count(DISTINCT {NORMALIZED_STOCK_CODE})::DOUBLE AS unique_stockcodes, avg(price) AS avg_unit_price"""


def daily(key: str = "'shop'") -> str:
    """Build the CTEs ``daily`` (a gap-filled ledger series per key value ``k``) and ``targets`` (unpivoted targets)."""
    return f"""
    observed AS (
        SELECT {key} AS k, invoice_ts::DATE AS date, {DAILY_MEASURES}
        FROM ledger_lines WHERE {key} IS NOT NULL GROUP BY 1, 2),
    calendar AS (
        SELECT k, {LAST_DATE} - min(date) + 1 AS history_days,
            unnest(generate_series(min(date), {LAST_DATE}, INTERVAL 1 DAY))::DATE AS date
        FROM observed GROUP BY k),
    daily AS (
        SELECT k, date, history_days, {LAST_DATE} - date AS age,
            coalesce(COLUMNS('^(daily|line|unique|avg)_.*'), 0) AS "\\0",
            coalesce(observed.daily_revenue / nullif(observed.daily_order_volume, 0), 0) AS avg_order_value
        FROM calendar LEFT JOIN observed USING (k, date)),
    targets AS (
        SELECT k, date, history_days, age, unnest(['daily_revenue', 'daily_order_volume']) AS target,
            unnest([daily_revenue, daily_order_volume]) AS value
        FROM daily)"""


def fill_missing_dates(daily_sql: str, source: str = "ledger_lines") -> str:
    """Build SQL that returns the ``daily_sql`` measures over the date range of ``source``, filling gaps with 0."""
    return f"""
    SELECT date, coalesce(COLUMNS(* EXCLUDE (date)), 0) AS "\\0"
    FROM (
        SELECT unnest(generate_series(min(invoice_ts)::DATE, max(invoice_ts)::DATE, INTERVAL 1 DAY))::DATE AS date
        FROM {source})
    LEFT JOIN ({daily_sql}) USING (date)"""
