"""Layouts of the retailer's CSV files: header aliases, null markers and value formats."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.schema import LEDGER_LINE_SCHEMA, LINE_SCHEMA

# Accepted header names for each column. The first alias takes precedence and is used on write.
HEADER_ALIASES = {
    "invoice": ("Invoice", "InvoiceNo"),
    "stock_code": ("StockCode",),
    "description": ("Description",),
    "quantity": ("Quantity",),
    "invoice_ts": ("InvoiceDate",),
    "price": ("Price",),
    "customer_id": ("Customer ID", "CustomerID"),
    "country": ("Country",),
    "year": ("Year",),
    "month": ("Month",),
    "day_name": ("DayOfWeek",),
    "hour": ("Hour",),
    "revenue": ("Total_Revenue",),
}

# Field values treated as null.
NULL_MARKERS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null", "None")

# Success markers, checksums, metadata and uncommitted files in job output directories.
COMMIT_ARTEFACT_REGEX = (
    r"(?:^|/)(?:_SUCCESS$|\.[^/]*\.crc$|_temporary/|_spark_metadata/)"
)


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename columns that match a header alias to their canonical names, ignoring surrounding whitespace."""
    canonical_names = {
        alias: col_name
        for col_name, aliases in HEADER_ALIASES.items()
        for alias in aliases
    }
    return df.toDF(*(canonical_names.get(name.strip(), name) for name in df.columns))


def is_missing(raw_col: Column) -> Column:
    return F.array_contains(F.expr(f"array{NULL_MARKERS}"), raw_col)


def null_if_missing(raw_col: Column) -> Column:
    return F.when(~is_missing(raw_col), raw_col)


@dataclass(frozen=True)
class ValueFormat:
    """A target type, a regex that valid strings must fully match, and an optional replacement applied before casting."""

    data_type: str
    pattern: str
    rewrite: str | None = None

    def parse(self, raw_col: Column) -> Column:
        """Parse a string column to the target type. Malformed or invalid values (e.g. 30 February) become null."""
        anchored_pattern = rf"\A(?:{self.pattern})\z"
        normalized = (
            raw_col
            if self.rewrite is None
            else F.regexp_replace(raw_col, anchored_pattern, self.rewrite)
        )
        return F.when(
            raw_col.rlike(anchored_pattern), normalized.try_cast(self.data_type)
        )


INTEGER_FORMAT = ValueFormat("long", r"[+-]?\d+")
DECIMAL_FORMAT = ValueFormat(
    "double", r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE](?:-\d+|\+?\d\d?))?"
)
ACCOUNT_NUMBER_FORMAT = ValueFormat("long", r"(-?\d+)(?:\.0+)?", "$1")
MONTH_FIRST_TIMESTAMP_FORMAT = ValueFormat(
    "timestamp_ntz", r"(\d\d?)/(\d\d?)/(\d{4}) (\d\d?:\d\d)", "$3-$1-$2 $4"
)
ISO_TIMESTAMP_FORMAT = ValueFormat("timestamp_ntz", r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d")


@dataclass(frozen=True)
class CsvLayout:
    """A CSV file specification: filename suffix, encoding, required columns and timestamp format.

    If ``written_by_jobs`` is set, Spark and Hadoop commit artefacts are excluded when matching files.
    """

    suffix: str
    encoding: str
    schema: StructType
    time_format: ValueFormat
    written_by_jobs: bool = False

    def matches(self, path_col: str) -> Column:
        has_suffix = F.col(path_col).endswith(self.suffix)
        return (
            has_suffix & ~F.col(path_col).rlike(COMMIT_ARTEFACT_REGEX)
            if self.written_by_jobs
            else has_suffix
        )

    def formats(self) -> dict[str, ValueFormat]:
        """Return the value format of each non-string column."""
        formats_by_col = {
            "quantity": INTEGER_FORMAT,
            "invoice_ts": self.time_format,
            "price": DECIMAL_FORMAT,
            "customer_id": ACCOUNT_NUMBER_FORMAT,
            "revenue": DECIMAL_FORMAT,
        }
        return {
            name: formats_by_col[name]
            for name in self.schema.names
            if name in formats_by_col
        }


RAW_EXPORT_LAYOUT = CsvLayout(
    ".csv", "ISO-8859-1", LINE_SCHEMA, MONTH_FIRST_TIMESTAMP_FORMAT
)
CLEAN_FILE_LAYOUT = CsvLayout(
    "", "UTF-8", LEDGER_LINE_SCHEMA, ISO_TIMESTAMP_FORMAT, written_by_jobs=True
)
