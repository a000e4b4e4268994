"""Data quality and cleaning queries for raw invoice lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.functions.text import normalize_id
from tillwise.operators import outliers, quality
from tillwise.operators.cleaning import (
    AMOUNT_COLUMNS,
    deduplicate_with_counts,
    sales_lines,
)
from tillwise.operators.quality import CleaningAudit
from tillwise.operators.statistics import Distributions
from tillwise.plans import etl
from tillwise.queries import shared_sql as sql
from tillwise.schema import LEDGER_LINE_SCHEMA, LINE_SCHEMA, LINE_COLUMNS
from tillwise.session import small_tasks
from tillwise.sources.storage import checkpoint, new_checkpoint_path
from tillwise.sources.tables import invoice_lines, ledger_lines


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned 13-column table for downstream jobs and return it."""
    return etl.write_clean_lines(
        invoice_lines(spark, data_dir), new_checkpoint_path(spark, "cleaning")
    )


CLEAN_TRANSACTIONS_SQL = (
    f"WITH {sql.CLEAN_CTES} SELECT {sql.COLUMNS}, {sql.TIME_PARTS}, revenue FROM clean"
)


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the quarantine table of rejected lines, each tagged with the first rule it failed."""
    return etl.quarantine_rejected_lines(
        invoice_lines(spark, data_dir), new_checkpoint_path(spark, "quarantine")
    )


REJECTED_LINES_SQL = f"""
    WITH {sql.CLEAN_CTES},
    uncancelled AS (SELECT {sql.COLUMNS}, count(*) AS n FROM invoice_lines WHERE NOT {sql.IS_CANCELLED} GROUP BY ALL)
    SELECT {sql.COLUMNS}, 'cancelled' AS reason, count(*) AS copies
    FROM invoice_lines WHERE {sql.IS_CANCELLED} GROUP BY ALL
    UNION ALL SELECT {sql.COLUMNS}, 'duplicate', n - 1 FROM uncancelled WHERE n > 1
    UNION ALL SELECT {sql.COLUMNS}, 'no_customer', 1 FROM uncancelled WHERE customer_id IS NULL
    UNION ALL SELECT {sql.COLUMNS}, 'not_positive', 1 FROM uncancelled
        WHERE customer_id IS NOT NULL AND NOT {sql.HAS_POSITIVE_AMOUNTS}
    UNION ALL SELECT {sql.COLUMNS}, 'quantity_outlier', 1 FROM (FROM sales EXCEPT FROM sized)
    UNION ALL SELECT {sql.COLUMNS}, 'price_outlier', 1 FROM (FROM sized EXCEPT FROM clean)"""


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type, non-null count and null count of each business column, ranked by most nulls."""
    return quality.missing_report(invoice_lines(spark, data_dir).select(*LINE_COLUMNS))


def _null_counts_sql(table: str, schema: StructType) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{field.name}' AS column_name, '{field.dataType.simpleString()}' AS data_type,
            count({field.name}) AS non_null, count(*) - count({field.name}) AS missing FROM {table}"""
        for field in schema
    )


MISSING_VALUE_REPORT_SQL = f"""
    SELECT *, {sql.divide_half_even("100 * missing", "missing + non_null", 2)} AS missing_pct,
        row_number() OVER (ORDER BY missing DESC, column_name)::INT AS position
    FROM ({_null_counts_sql("invoice_lines", LINE_SCHEMA)})"""


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type, non-null count and null count of each ledger column after cleaning."""
    return quality.table_profile(ledger_lines(spark, data_dir))


TABLE_PROFILE_SQL = _null_counts_sql("ledger_lines", LEDGER_LINE_SCHEMA)


def raw_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for raw quantity and price, including negative values and outliers."""
    return Distributions(invoice_lines(spark, data_dir), AMOUNT_COLUMNS).describe()


RAW_AMOUNT_STATS_SQL = f"""
    SELECT column_name, {sql.SUMMARY_STATS} FROM {sql.unpivot("invoice_lines", *AMOUNT_COLUMNS)} GROUP BY 1"""


def consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cancellations, invalid quantities, invalid prices and exact duplicates."""
    return CleaningAudit(
        deduplicate_with_counts(invoice_lines(spark, data_dir))
    ).consistency()


CONSISTENCY_AUDIT_SQL = f"""
    SELECT count(*) AS total_rows, count(*) FILTER ({sql.IS_CANCELLED}) AS cancelled,
        count(*) FILTER (quantity < 0) AS negative_quantity, count(*) FILTER (quantity = 0) AS zero_quantity,
        count(*) FILTER (price <= 0) AS nonpositive_price, count(*) FILTER (price < 0) AS negative_price,
        count(*) - count(DISTINCT ({sql.COLUMNS})) AS duplicates
    FROM invoice_lines"""


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows removed by each cleaning step."""
    return CleaningAudit(
        deduplicate_with_counts(invoice_lines(spark, data_dir))
    ).funnel()


_REMAINING_ROWS_CTES = f"""
    uncancelled AS (SELECT {sql.COLUMNS} FROM invoice_lines WHERE NOT {sql.IS_CANCELLED}),
    remaining AS (
        SELECT 0 AS step_no, count(*) AS n FROM invoice_lines
        UNION ALL SELECT 1, count(*) FROM uncancelled
        UNION ALL SELECT 2, count(*) FROM (SELECT DISTINCT * FROM uncancelled)
        UNION ALL SELECT 3, count(customer_id) FROM (SELECT DISTINCT * FROM uncancelled)
        UNION ALL SELECT 4, count(*) FROM sales
        UNION ALL SELECT unnest([5, 6]), count(*) FROM clean),
    steps AS (
        SELECT step_no, lag(n) OVER (ORDER BY step_no) AS rows_before, n AS rows_after, rows_before - n AS removed
        FROM remaining QUALIFY step_no > 0)"""
CLEANING_FUNNEL_SQL = f"""
    WITH {sql.CLEAN_CTES}, {_REMAINING_ROWS_CTES}
    SELECT step_no, {list(quality.CLEANING_STEPS)}[step_no] AS step, rows_before, rows_after, removed,
        {sql.divide_half_even("100 * removed", "rows_before", 2)} AS pct_of_step,
        {sql.divide_half_even("100 * removed", "(SELECT count(*) FROM invoice_lines)", 2)} AS pct_of_raw
    FROM steps"""


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score four data quality dimensions before and after applying the cleaning rules."""
    return CleaningAudit(
        deduplicate_with_counts(invoice_lines(spark, data_dir))
    ).scorecard()


QUALITY_SCORECARD_SQL = f"""
    WITH {sql.CLEAN_CTES}, {_REMAINING_ROWS_CTES},
    passing AS (
        SELECT unnest([1, 2, 3, 4]) AS step_no, count(*) AS total,
            unnest(['Consistency', 'Uniqueness', 'Completeness', 'Validity']) AS dimension,
            unnest([count(*) FILTER (NOT {sql.IS_CANCELLED}), count(DISTINCT ({sql.COLUMNS})),
                count(customer_id), count(*) FILTER ({sql.HAS_POSITIVE_AMOUNTS})]) AS n
        FROM invoice_lines)
    SELECT dimension, 100 * n / nullif(total, 0) AS before_pct,
        (SELECT max(100)::DOUBLE FROM sales) AS after_pct, removed AS rows_removed
    FROM passing JOIN steps USING (step_no)"""


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact IQR fences that cleaning applies, first to quantity and then to price."""
    value_counts = outliers.joint_value_counts(
        sales_lines(invoice_lines(spark, data_dir))
    )
    return outliers.fence_report(value_counts, outliers.iqr_fences(value_counts))


IQR_FENCES_SQL = f"""
    WITH {sql.CLEAN_CTES}
    SELECT 'quantity' AS column_name, *, (SELECT count(*) FROM sized) AS rows_kept FROM quantity_fence
    UNION ALL SELECT 'price', *, (SELECT count(*) FROM clean) FROM price_fence"""


def approx_iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return IQR fences from approximate quartiles with bounded rank error. Row counts are exact."""
    raw_lines = invoice_lines(spark, data_dir)
    with small_tasks(raw_lines):
        amounts = checkpoint(sales_lines(raw_lines).select(*outliers.OUTLIER_COLUMNS))
    return outliers.fence_report(
        amounts.withColumn("rows", F.lit(1)), outliers.approx_iqr_fences(amounts)
    )


def outlier_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics for quantity and price, before and after outlier removal."""
    value_counts = outliers.joint_value_counts(
        sales_lines(invoice_lines(spark, data_dir))
    )
    return outliers.box_stats_before_and_after(
        value_counts, outliers.iqr_fences(value_counts)
    )


OUTLIER_BOX_STATS_SQL = f"""
    WITH {sql.CLEAN_CTES},
    amounts AS (
        SELECT 'before' AS stage, * FROM {sql.unpivot("sales", *AMOUNT_COLUMNS)}
        UNION ALL SELECT 'after', * FROM {sql.unpivot("clean", *AMOUNT_COLUMNS)}),
    boxes AS (SELECT stage, column_name, {sql.SUMMARY_STATS} FROM amounts GROUP BY ALL),
    placed AS (
        SELECT *, x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
        FROM amounts JOIN boxes USING (stage, column_name))
    SELECT stage, column_name, n, q1, median, q3, min(x) FILTER (inside) AS lower_whisker,
        max(x) FILTER (inside) AS upper_whisker, count(*) FILTER (NOT inside) AS outliers
    FROM placed GROUP BY ALL"""


def normalize_stock_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines and distinct raw spellings for each normalized stock code."""
    raw_code_counts = (
        invoice_lines(spark, data_dir)
        .groupBy(F.col("stock_code").alias("spelling"))
        .count()
    )
    by_normalized_code = raw_code_counts.groupBy(
        normalize_id("spelling").alias("stock_code")
    )
    return by_normalized_code.agg(
        F.sum("count").alias("lines"), F.count("spelling").alias("spellings")
    )


NORMALIZE_STOCK_CODES_SQL = f"""
    SELECT {sql.NORMALIZED_STOCK_CODE} AS stock_code, count(*) AS lines, count(DISTINCT stock_code) AS spellings
    FROM invoice_lines GROUP BY 1"""


def validate_clean_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ledger's row count, nulls, duplicates, invalid amounts and coverage, with a pass/fail flag."""
    return quality.validate_output(ledger_lines(spark, data_dir))


VALIDATE_CLEAN_OUTPUT_SQL = f"""
    SELECT count(*) AS row_count,
        {" + ".join(f"count(*) - count({name})" for name in LEDGER_LINE_SCHEMA.names)} AS null_cells,
        count(*) - count(DISTINCT ({sql.COLUMNS}, revenue)) AS duplicate_rows,
        count(*) FILTER (quantity < 0) AS negative_quantity_rows,
        count(*) FILTER (price < 0) AS negative_price_rows,
        count(*) FILTER (revenue <= 0) AS nonpositive_revenue_rows,
        count(DISTINCT customer_id) AS customers, count(DISTINCT stock_code) AS stock_codes,
        min(invoice_ts) AS first_ts, max(invoice_ts) AS last_ts, fsum(revenue) AS total_revenue,
        null_cells = 0 AND nonpositive_revenue_rows = 0 AS passed
    FROM ledger_lines"""
