"""Parse CSV files into typed invoice lines, reporting every skipped file and rejected record."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.text import strip
from tillwise.operators.frames import projection_barrier
from tillwise.sources.csv_layout import CsvLayout, is_missing, null_if_missing
from tillwise.sources.csv_records import (
    get_raw_columns,
    read_file_chunks,
    split_records,
)
from tillwise.sources.file_tree import FileTree
from tillwise.sources.storage import checkpoint


@dataclass(frozen=True)
class ParsedFiles:
    """File paths and their parsed records. Cache ``records`` to get lines and reports from a single read."""

    layout: CsvLayout
    paths: DataFrame
    records: DataFrame

    def lines(self) -> DataFrame:
        """Return one typed row per valid record, with its ``file_path``."""
        return self.records.filter("is_record AND reason IS NULL").selectExpr(
            "file_path", *self.layout.schema.names
        )

    def unreadable(self) -> DataFrame:
        """Return the raw text of each rejected record, with its ``file_path`` and rejection ``reason``."""
        return self.records.filter("is_record AND reason IS NOT NULL").select(
            "file_path", "reason", "record"
        )

    def file_report(self) -> DataFrame:
        """Return each file's ``status``, header aliases, and total and rejected record counts."""
        header_cols = "invoice_header", "customer_header"
        file_stats_df = (
            self.records.filter("has_header")
            .groupBy("file_path", *header_cols)
            .agg(
                F.expr("bool_or(reason <=> 'missing_columns') AS lacks_columns"),
                F.count_if("is_record").alias("records"),
                F.expr("count_if(is_record AND reason IS NOT NULL) AS unreadable"),
            )
        )
        status = (
            F.when(~self.layout.matches("file_path"), "skipped")
            .when(F.isnull("records"), "empty")
            .when(F.col("lacks_columns"), "missing_columns")
            .otherwise("ok")
        )
        files_df = self.paths.join(file_stats_df, "file_path", "left")
        trimmed_headers = [strip(name).alias(name) for name in header_cols]
        return files_df.select(
            "file_path",
            status.alias("status"),
            *trimmed_headers,
            "records",
            "unreadable",
        ).fillna(0)


def _cast_and_validate(records_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Cast each record's fields and set ``reason`` to the first failed validation, if any."""
    raw_cols = get_raw_columns(layout)
    formats = layout.formats()
    reason = F.when(F.array_contains("positions", -1), "missing_columns")
    reason = reason.when(F.expr("size(fields) != size(header)"), "field_count")
    for name in formats:
        reason = reason.when(
            F.isnull(name) & ~is_missing(raw_cols[name]), f"malformed_{name}"
        )

    def get_header_name(col_name: str) -> Column:
        return F.expr(
            f"get(header, get(positions, {layout.schema.names.index(col_name)}))"
        )

    parsed_df = records_df.select(
        "*",
        projection_barrier(
            **{name: fmt.parse(raw_cols[name]) for name, fmt in formats.items()}
        ),
    )
    return parsed_df.select("*", projection_barrier(reason=reason)).select(
        "file_path",
        *(
            name if name in formats else null_if_missing(raw_col).alias(name)
            for name, raw_col in raw_cols.items()
        ),
        "reason",
        F.expr("header IS NOT NULL AS has_header"),
        F.expr("record IS NOT NULL AS is_record"),
        F.expr("if(reason IS NULL, NULL, record) AS record"),
        get_header_name("invoice").alias("invoice_header"),
        get_header_name("customer_id").alias("customer_header"),
    )


def parse_archive(files_df: DataFrame, layout: CsvLayout) -> ParsedFiles:
    """Parse files given as (``file_path``, ``file_bytes``) rows, skipping those without the layout's suffix."""
    records_df = split_records(files_df.filter(layout.matches("file_path")), layout)
    return ParsedFiles(
        layout, files_df.select("file_path"), _cast_and_validate(records_df, layout)
    )


def parse_files(tree: FileTree, files_df: DataFrame, layout: CsvLayout) -> ParsedFiles:
    """Parse the files in ``files_df``, a materialized subset of the tree's file listing."""
    records_df = split_records(read_file_chunks(tree, files_df), layout)
    return ParsedFiles(
        layout, files_df.select("file_path"), _cast_and_validate(records_df, layout)
    )


def read_csv_files(spark: SparkSession, source: str, layout: CsvLayout) -> ParsedFiles:
    """Read a CSV file or directory tree. Column order and header aliases may vary between files.

    Hidden files are included. Raises ``FileNotFoundError`` if no file has the layout's suffix.
    """
    tree = FileTree.at(spark, source)
    files_df = checkpoint(
        tree.listing(spark.range(1, numPartitions=1)).filter(
            layout.matches("file_path")
        )
    )
    if files_df.isEmpty():
        raise FileNotFoundError(f"No input file under {source}")
    return parse_files(tree, files_df, layout)
