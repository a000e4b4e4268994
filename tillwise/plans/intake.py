"""Ingestion jobs that load a directory tree of CSV files into a typed table and report all skipped input."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.cleaning import add_time_parts
from tillwise.schema import LEDGER_COLUMNS, LEDGER_LINE_SCHEMA, extend, enforce_schema
from tillwise.sources.csv_layout import (
    CLEAN_FILE_LAYOUT,
    RAW_EXPORT_LAYOUT,
    normalize_columns,
)
from tillwise.sources.csv_lines import ParsedFiles, read_csv_files
from tillwise.sources.storage import cached, resolve_existing_path, new_checkpoint_path
from tillwise.sources.tables import Tables, write_table, write_tables

ANALYSIS_TIME_PARTS = ("month", "day_name", "hour", "iso_week")


def _write_intake_tables(files: ParsedFiles, lines: DataFrame, output: str) -> Tables:
    with cached(files.records):
        tables = {
            "lines": lines,
            "unreadable_records": files.unreadable(),
            "file_report": files.file_report(),
        }
        return write_tables(tables, output)


def load_exports(spark: SparkSession, source: str, output: str) -> Tables:
    """Load the raw exports under ``source`` into the ``lines`` table without cleaning them."""
    files = read_csv_files(spark, source, RAW_EXPORT_LAYOUT)
    return _write_intake_tables(files, files.lines(), output)


def load_clean_files(spark: SparkSession, source: str, output: str) -> Tables:
    """Load the clean files under ``source`` into ``lines``, recomputing calendar columns from the timestamps."""
    files = read_csv_files(spark, source, CLEAN_FILE_LAYOUT)
    return _write_intake_tables(
        files, add_time_parts(files.lines(), ANALYSIS_TIME_PARTS), output
    )


def load_for_analysis(
    spark: SparkSession,
    source: str,
    file_format: str = "csv",
    columns: Sequence[str] = LEDGER_COLUMNS,
) -> DataFrame:
    """Read ``columns`` of the clean lines from CSV or Parquet, failing on empty input or malformed records.

    CSV is parsed once and staged in the checkpoint directory, so later scans benefit from column pruning.
    """
    if file_format == "parquet":
        return enforce_schema(
            normalize_columns(spark.read.parquet(resolve_existing_path(spark, source))),
            columns,
        )
    schema = extend(field for field in LEDGER_LINE_SCHEMA if field.name in columns)
    files = read_csv_files(spark, source, replace(CLEAN_FILE_LAYOUT, schema=schema))
    files = replace(
        files,
        records=write_table(
            files.records, new_checkpoint_path(spark, "input"), "records"
        ),
    )
    if (bad_record := files.unreadable().first()) is not None:
        raise ValueError(
            f"{bad_record.file_path} has an unreadable record ({bad_record.reason})"
        )
    return enforce_schema(files.lines(), columns)


def load_timestamped_lines(
    spark: SparkSession,
    source: str,
    file_format: str = "csv",
    columns: Sequence[str] = LEDGER_COLUMNS,
) -> DataFrame:
    """Call ``load_for_analysis`` and drop null timestamps, which reports, segments and forecasts cannot use."""
    return load_for_analysis(spark, source, file_format, columns).filter(
        "invoice_ts IS NOT NULL"
    )
