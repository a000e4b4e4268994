"""Streaming sources for incremental tables."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.schema import RECEIVED_LINE_SCHEMA
from tillwise.sources.csv_layout import RAW_EXPORT_LAYOUT
from tillwise.sources.file_tree import FileTree

FILES_PER_BATCH = 10_000


def read_line_stream(
    spark: SparkSession,
    inbox: str,
    files_per_batch: int = FILES_PER_BATCH,
    max_file_age: str = "36500d",
) -> DataFrame:
    """Stream raw lines, including ``received_at``, from Parquet files as they arrive under ``inbox``.

    Spark tracks the paths of files up to ``max_file_age`` older than the newest, and ignores older files.
    Copied files keep their modification time, so the default excludes none; lower it if files are written in place.
    """
    reader = spark.readStream.schema(RECEIVED_LINE_SCHEMA).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=max_file_age
    )
    return reader.parquet(inbox, recursiveFileLookup=True)


def read_export_stream(spark: SparkSession, inbox: str) -> DataFrame:
    """Stream the ``file_path`` and ``size`` of all raw CSV exports under ``inbox`` on every trigger.

    Listing runs on the executors and the consuming table tracks ingested files, so no process holds all paths.
    """
    triggers = spark.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1, numPartitions=1
    )
    return (
        FileTree.at(spark, inbox)
        .listing(triggers)
        .filter(RAW_EXPORT_LAYOUT.matches("file_path"))
    )
