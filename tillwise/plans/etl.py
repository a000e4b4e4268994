"""ETL job that converts raw CSV exports into validated clean files."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.cleaning import (
    add_derived_columns,
    clean_transactions,
    deduplicate_with_counts,
    is_sale,
    rejected_lines,
)
from tillwise.operators.outliers import inside
from tillwise.operators.quality import CleaningAudit, missing_report, validate_output
from tillwise.sources.clean_files import read_clean_csv, write_clean_csv
from tillwise.sources.csv_layout import RAW_EXPORT_LAYOUT
from tillwise.sources.csv_lines import read_csv_files
from tillwise.sources.storage import cached, checkpoint_as_parquet
from tillwise.sources.tables import Tables, write_table, write_tables

CLEAN_LINES_TABLE = "clean_lines"

log = logging.getLogger(__name__)


def run_etl(spark: SparkSession, source: str, output: str) -> Tables:
    """Audit and clean the exports under ``source``, write them as CSV, then reload and validate them.

    A validation failure is logged and recorded in the ``validation`` table; it does not fail the job.
    """
    exports = read_csv_files(spark, source, RAW_EXPORT_LAYOUT)
    with cached(exports.records):
        raw_lines = exports.lines().drop("file_path")
        distinct_lines = checkpoint_as_parquet(
            deduplicate_with_counts(raw_lines), "distinct-lines"
        )
        audit = CleaningAudit(distinct_lines)
        clean_lines = export_clean_lines(
            add_derived_columns(
                distinct_lines.filter(is_sale() & inside(audit.fences))
            ),
            output,
        )
        reports = {
            "validation": validate_output(clean_lines),
            "file_report": exports.file_report(),
            "unreadable_records": exports.unreadable(),
            "raw_missing_values": missing_report(raw_lines),
            "consistency_audit": audit.consistency(),
            "quality_scorecard": audit.scorecard(),
            "cleaning_funnel": audit.funnel(),
            "fences": audit.fence_report(),
            "outlier_box_stats": audit.box_stats(),
        }
        written_reports = write_tables(reports, output)
    validation = written_reports["validation"].first()
    if not validation.passed:
        message = "The clean lines fail validation: %d null cells, %d rows without positive revenue"
        log.warning(message, validation.null_cells, validation.nonpositive_revenue_rows)
    return {CLEAN_LINES_TABLE: clean_lines} | written_reports


def export_clean_lines(lines: DataFrame, output: str) -> DataFrame:
    """Write clean lines as CSV under ``output`` and return the reloaded DataFrame."""
    path = f"{output}/{CLEAN_LINES_TABLE}"
    write_clean_csv(lines, path)
    return read_clean_csv(lines.sparkSession, path)


def write_clean_lines(raw_lines: DataFrame, output: str) -> DataFrame:
    """Clean typed raw lines, write them to a Parquet table for downstream jobs, and return that table."""
    return write_table(clean_transactions(raw_lines), output, CLEAN_LINES_TABLE)


def quarantine_rejected_lines(raw_lines: DataFrame, output: str) -> DataFrame:
    """Write the lines rejected by cleaning, each with its rejection reason, and return that table."""
    return write_table(rejected_lines(raw_lines), output, "rejected_lines")
