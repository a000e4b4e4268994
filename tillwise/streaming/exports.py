"""Incremental ingestion of raw CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tillwise.functions.numeric import money_total
from tillwise.operators.cleaning import add_revenue, has_customer
from tillwise.schema import LINE_SCHEMA, extend
from tillwise.session import run_concurrently
from tillwise.sources.csv_layout import RAW_EXPORT_LAYOUT
from tillwise.sources.csv_lines import parse_files
from tillwise.sources.file_tree import FileTree
from tillwise.sources.storage import cached, checkpoint
from tillwise.streaming.store import Batch, IncrementalTable, Subtable

_LOADED_FILE_SCHEMA = extend(file_path=StringType())
_LOADED_LINE_SCHEMA = StructType([*_LOADED_FILE_SCHEMA, *LINE_SCHEMA])
_CORRUPT_RECORD_SCHEMA = extend(
    _LOADED_FILE_SCHEMA, reason=StringType(), record=StringType()
)
_FILES, _LINES, _UNREADABLE = (
    Subtable(name, order=["file_path"])
    for name in ("files", "lines", "unreadable_records")
)


class ExportIngestion(IncrementalTable):
    """Typed, uncleaned records from the exports under ``inbox``. Consumes ``read_export_stream``."""

    def __init__(self, spark: SparkSession, root: str, inbox: str):
        super().__init__(spark, root)
        self.inbox = inbox

    def update(self, batch: Batch, rows: DataFrame) -> None:
        new_files = checkpoint(
            rows.join(
                batch.before.read(_FILES, _LOADED_FILE_SCHEMA), "file_path", "left_anti"
            )
        )
        if new_files.isEmpty():
            return
        exports = parse_files(
            FileTree.at(self.spark, self.inbox), new_files, RAW_EXPORT_LAYOUT
        )
        with cached(exports.records):
            run_concurrently(
                self.spark,
                lambda: batch.append(_FILES, exports.paths),
                lambda: batch.append(_LINES, exports.lines()),
                lambda: batch.append(_UNREADABLE, exports.unreadable()),
            )

    def current(self) -> DataFrame:
        return self.snapshot().read(_LINES, _LOADED_LINE_SCHEMA)

    def unreadable(self) -> DataFrame:
        return self.snapshot().read(_UNREADABLE, _CORRUPT_RECORD_SCHEMA)

    def file_totals(self) -> DataFrame:
        """Return control totals for each file with at least one loaded line."""
        lines_by_file = add_revenue(self.current()).groupBy("file_path")
        return lines_by_file.agg(
            F.count("*").alias("lines"),
            F.count_if(~has_customer()).alias("guest_lines"),
            money_total("revenue").cast("double").alias("revenue"),
            F.min("invoice_ts").alias("first_ts"),
            F.max("invoice_ts").alias("last_ts"),
        )
