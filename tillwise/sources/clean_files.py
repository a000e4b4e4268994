"""Read and write clean invoice lines as UTF-8 CSV, and validate files submitted by branches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.schema import CLEAN_LINE_SCHEMA, extend
from tillwise.sources.csv_layout import (
    CLEAN_FILE_LAYOUT,
    DECIMAL_FORMAT,
    HEADER_ALIASES,
    ISO_TIMESTAMP_FORMAT,
    ValueFormat,
    is_missing,
    null_if_missing,
)
from tillwise.sources.csv_records import get_raw_columns, split_records
from tillwise.sources.storage import Location, escape_glob
from tillwise.sources.tables import create_overwrite_writer

# Header names required for forecasting. They must match exactly.
FORECAST_HEADER = (
    "Customer ID",
    "Invoice",
    "InvoiceDate",
    "Price",
    "Quantity",
    "StockCode",
    "Total_Revenue",
)

_EXPORT_SCHEMA = extend(
    **{HEADER_ALIASES[field.name][0]: field.dataType for field in CLEAN_LINE_SCHEMA}
)
# A multiline CSV file is read by a single task, so limit each file to about 100 MB.
_RECORDS_PER_FILE = 1_000_000
_CSV_OPTIONS = {
    "header": True,
    "encoding": CLEAN_FILE_LAYOUT.encoding,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_clean_csv(lines_df: DataFrame, path: str) -> None:
    """Write the thirteen clean columns to a directory of CSV files, overwriting any previous export.

    Timestamps are formatted as ``yyyy-MM-dd HH:mm:ss``, with fractional seconds only when nonzero.
    """
    formatted_df = lines_df.withColumn("invoice_ts", F.col("invoice_ts").cast("string"))
    export_df = formatted_df.selectExpr(*CLEAN_LINE_SCHEMA.names).toDF(
        *_EXPORT_SCHEMA.names
    )
    create_overwrite_writer(export_df, path).options(
        **_CSV_OPTIONS, maxRecordsPerFile=_RECORDS_PER_FILE
    ).csv(path)


def read_clean_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_clean_csv``. A header mismatch or malformed record fails the job that reads it."""
    if not (Location(spark, path) / "_SUCCESS").exists():
        raise FileNotFoundError(
            f"No complete clean files at {path}; run the cleaning job first"
        )
    reader = spark.read.schema(_EXPORT_SCHEMA).options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    lines_df = reader.csv(escape_glob(path)).toDF(*CLEAN_LINE_SCHEMA.names)
    return lines_df.withColumns(
        {
            name: null_if_missing(F.col(name))
            for name, dtype in lines_df.dtypes
            if dtype == "string"
        }
    )


def forecast_input_check(files_df: DataFrame) -> DataFrame:
    """Validate each (``file_path``, ``file_bytes``) row for forecasting, reporting the first failed check or ``ok``."""
    raw_cols = get_raw_columns(CLEAN_FILE_LAYOUT)

    def is_malformed(
        col_name: str, value_format: ValueFormat = DECIMAL_FORMAT
    ) -> Column:
        return ~is_missing(raw_cols[col_name]) & F.isnull(
            value_format.parse(raw_cols[col_name])
        )

    file_stats_df = (
        split_records(files_df, CLEAN_FILE_LAYOUT)
        .groupBy("file_path", "header")
        .agg(
            F.count("record").alias("records"),
            F.bool_or(is_malformed("invoice_ts", ISO_TIMESTAMP_FORMAT)).alias(
                "bad_date"
            ),
            F.bool_or(
                is_malformed("revenue")
                | is_malformed("quantity")
                | is_malformed("price")
            ).alias("bad_number"),
        )
    )
    missing_cols = F.array_except(F.lit(list(FORECAST_HEADER)), "header")
    status = (
        F.when(F.isnull("header"), "empty")
        .when(F.col("records") == 0, "no_records")
        .when(F.size(missing_cols) > 0, "missing_columns")
        .when(F.col("bad_date"), "bad_date")
        .when(F.col("bad_number"), "bad_number")
        .otherwise("ok")
    )
    missing_cols_str = F.when(
        status == "missing_columns", F.array_join(missing_cols, ", ")
    )
    return file_stats_df.select(
        "file_path",
        status.alias("verdict"),
        "records",
        missing_cols_str.alias("missing_columns"),
    )
