"""Queries that validate archived CSV files and export cleaned lines."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.cleaning import add_time_parts
from tillwise.plans.etl import export_clean_lines
from tillwise.queries import shared_sql as sql
from tillwise.sources import clean_files
from tillwise.sources.csv_layout import NULL_MARKERS, RAW_EXPORT_LAYOUT
from tillwise.sources.csv_lines import parse_archive
from tillwise.sources.storage import new_checkpoint_path
from tillwise.sources.tables import ledger_lines, read_table


def export_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the validation status, header variants and malformed records of each raw file."""
    return parse_archive(
        read_table(spark, data_dir, "export_files"), RAW_EXPORT_LAYOUT
    ).file_report()


def unreadable_export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed records with their raw text and failure reason, so they can be fixed upstream."""
    return parse_archive(
        read_table(spark, data_dir, "export_files"), RAW_EXPORT_LAYOUT
    ).unreadable()


def forecast_input_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each branch file against the forecasting job's input requirements."""
    return clean_files.forecast_input_check(read_table(spark, data_dir, "ledger_files"))


def export_clean_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ledger as a 13-column CSV for downstream tools and return the data read back from it."""
    return export_clean_lines(
        add_time_parts(ledger_lines(spark, data_dir)),
        new_checkpoint_path(spark, "export"),
    )


_ROUND_TRIP_TEXT_SQL = ", ".join(
    f"CASE WHEN {column} NOT IN {NULL_MARKERS} THEN {column} END AS {column}"
    for column in ("invoice", "stock_code", "description", "country")
)
EXPORT_CLEAN_CSV_SQL = f"""
    SELECT * EXCLUDE (revenue) REPLACE ({_ROUND_TRIP_TEXT_SQL}), {sql.TIME_PARTS}, revenue FROM ledger_lines"""
