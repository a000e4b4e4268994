"""Distribution, correlation, anomaly and sampling queries over ledger lines."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import outliers, overview, sampling
from tillwise.operators.statistics import LINE_MEASURES, Distributions
from tillwise.plans import exploration
from tillwise.queries import shared_sql as sql
from tillwise.sources.tables import ledger_lines

SAMPLE_SIZE = 5000

_AMOUNTS_SQL = sql.unpivot("ledger_lines", *LINE_MEASURES)


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headline counts, the date range, total revenue and mean invoice value."""
    return overview.dataset_overview(ledger_lines(spark, data_dir))


DATASET_OVERVIEW_SQL = """
    SELECT count(*) AS lines, count(DISTINCT invoice) AS invoices, count(DISTINCT customer_id) AS customers,
        count(DISTINCT stock_code) AS stock_codes, count(DISTINCT country) AS countries,
        min(invoice_ts)::DATE AS first_date, max(invoice_ts)::DATE AS last_date, fsum(revenue) AS total_revenue,
        (SELECT avg(value) FROM (
            SELECT fsum(revenue) AS value FROM ledger_lines WHERE invoice IS NOT NULL GROUP BY invoice
        )) AS avg_invoice_value
    FROM ledger_lines"""


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of invoices, customers and products, per month and overall."""
    return overview.approx_distinct_counts(ledger_lines(spark, data_dir))


def descriptive_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute descriptive statistics, including skewness and kurtosis, for quantity, price and revenue."""
    return Distributions(ledger_lines(spark, data_dir)).descriptive_stats()


DESCRIPTIVE_STATS_SQL = f"""
    SELECT column_name, {sql.SUMMARY_STATS}, 100 * sd / mean AS cv_pct,
        skewness(x) AS skewness, kurtosis(x) AS kurtosis
    FROM {_AMOUNTS_SQL} GROUP BY 1"""


def value_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 50-bin histograms of quantity, price and revenue."""
    return exploration.value_histograms(Distributions(ledger_lines(spark, data_dir)))


VALUE_HISTOGRAMS_SQL = sql.histograms(_AMOUNTS_SQL, 50, "lines")


def value_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates of quantity, price and revenue over all lines."""
    return Distributions(ledger_lines(spark, data_dir)).densities()


VALUE_DENSITY_SQL = f"""
    WITH grid AS (
        SELECT column_name, n, h, unnest(range(200))::INT AS point, lo - 3 * h AS start, hi - lo + 6 * h AS span
        FROM (
            SELECT column_name, count(*) AS n, stddev_samp(x) * pow(n, -0.2) AS h, min(x) AS lo, max(x) AS hi
            FROM {_AMOUNTS_SQL} GROUP BY 1 HAVING lo < hi)),
    curve AS (
        SELECT column_name, point, start + point * span / 199 AS spot,
            sum(copies * exp(-pow((start + point * span / 199 - x) / h, 2) / 2) / (n * h * sqrt(2 * pi()))) AS d
        FROM grid JOIN (SELECT *, count(*) AS copies FROM {_AMOUNTS_SQL} GROUP BY ALL) USING (column_name)
        GROUP BY ALL)
    SELECT column_name, point, spot AS x, if(d < 1e-12, 0, d) AS density FROM curve"""


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line counts for the top 10 countries, each weekday and the top 5 hours."""
    return overview.category_counts(ledger_lines(spark, data_dir))


CATEGORY_COUNTS_SQL = """
    SELECT 'country' AS category, country AS label,
        row_number() OVER (ORDER BY count(*) DESC, country)::INT AS position, count(*) AS lines
    FROM ledger_lines WHERE country IS NOT NULL GROUP BY country QUALIFY position <= 10
    UNION ALL
    SELECT 'weekday', dayname(invoice_ts), row_number() OVER (ORDER BY min(isodow(invoice_ts)))::INT, count(*)
    FROM ledger_lines GROUP BY 2
    UNION ALL
    SELECT 'hour', label, row_number() OVER (ORDER BY label)::INT, n
    FROM (SELECT strftime(invoice_ts, '%H') AS label, count(*) AS n FROM ledger_lines
        GROUP BY 1 ORDER BY n DESC, label LIMIT 5)"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among quantity, price, revenue, month and hour."""
    return exploration.line_correlations(ledger_lines(spark, data_dir))


CORRELATION_MATRIX_SQL = (
    f"WITH lines AS (SELECT *, {sql.TIME_PARTS} FROM ledger_lines) "
    + " UNION ALL ".join(
        f"SELECT '{a}' AS column_a, '{b}' AS column_b, nullif(corr({a}, {b}), 'NaN') AS r FROM lines"
        for a in exploration.CORRELATION_COLUMNS
        for b in exploration.CORRELATION_COLUMNS
    )
)


def revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines whose revenue is more than three standard deviations above the mean."""
    lines = ledger_lines(spark, data_dir)
    return outliers.filter_anomalies(lines, outliers.anomaly_summary(lines))


REVENUE_ANOMALIES_SQL = f"""
    SELECT *, {sql.ANOMALY_THRESHOLD} AS threshold,
        100 * count(*) OVER () / (SELECT count(*) FROM ledger_lines) AS anomaly_pct
    FROM ledger_lines WHERE revenue > {sql.ANOMALY_THRESHOLD}"""


def top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 anomalous lines by revenue."""
    return outliers.top_anomalies(ledger_lines(spark, data_dir))


TOP_ANOMALIES_SQL = f"""
    SELECT row_number() OVER (
            ORDER BY round(revenue, 4) DESC, invoice_ts, description NULLS LAST, quantity, price, country NULLS LAST
        )::INT AS position, invoice_ts, description, quantity, price, revenue, country
    FROM ledger_lines WHERE revenue > {sql.ANOMALY_THRESHOLD} QUALIFY position <= 10"""


def sample_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible uniform sample of 5,000 lines for scatter plots."""
    return sampling.sample_rows(
        ledger_lines(spark, data_dir), SAMPLE_SIZE, sampling.parquet_row_id()
    )
