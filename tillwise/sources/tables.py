"""Read the shop's named input tables and write job outputs as Parquet."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tillwise import schema
from tillwise.session import run_concurrently
from tillwise.sources.storage import Location, escape_glob

Tables = dict[str, DataFrame]

INPUT_SCHEMAS = {
    "invoice_lines": schema.RECEIVED_LINE_SCHEMA,
    "ledger_lines": schema.LEDGER_LINE_SCHEMA,
    "export_files": schema.ARCHIVED_FILE_SCHEMA,
    "ledger_files": schema.ARCHIVED_FILE_SCHEMA,
    "account_tiers": schema.ACCOUNT_TIER_SCHEMA,
    "product_ranges": schema.PRODUCT_RANGE_SCHEMA,
    "demand_plans": schema.DEMAND_PLAN_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a directory, with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the open year's raw invoice lines, including their arrival timestamps."""
    return read_table(spark, data_dir, "invoice_lines")


def ledger_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the closed years' cleaned lines, including their booked revenue."""
    return read_table(spark, data_dir, "ledger_lines")


def create_overwrite_writer(frame: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer. Raise ``FileExistsError`` if ``path`` contains anything but table output."""
    unexpected_entries = [
        name
        for name in Location(frame.sparkSession, path).names()
        if not name.lstrip(".").startswith(
            ("part-", "_SUCCESS", "_temporary", "__magic")
        )
    ]
    if unexpected_entries:
        raise FileExistsError(
            f"{path} holds {unexpected_entries[0]}, which is not table output; not replacing it"
        )
    return frame.write.mode("overwrite")


def write_table(frame: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``frame`` as the table ``<folder>/<name>`` and return the stored table."""
    path = f"{folder}/{name}"
    create_overwrite_writer(frame, path).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(escape_glob(path))


def write_tables(tables: Tables, folder: str) -> Tables:
    """Write several tables concurrently, so that small reports do not leave the cluster idle."""
    spark = next(iter(tables.values())).sparkSession
    write_tasks = [
        partial(write_table, frame, folder, name) for name, frame in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *write_tasks)))


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Tables]) -> Tables:
    """Run independent job steps concurrently and return all their output tables."""
    return {
        name: table
        for tables in run_concurrently(spark, *steps)
        for name, table in tables.items()
    }
