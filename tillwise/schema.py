"""Schema definitions for the tables the library reads and writes."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def extend(base: Iterable[StructField] = (), **fields: DataType) -> StructType:
    """Return a new schema with ``fields`` appended to ``base``."""
    return StructType(
        [*base, *(StructField(name, dtype) for name, dtype in fields.items())]
    )


LINE_SCHEMA = extend(
    invoice=StringType(),
    stock_code=StringType(),
    description=StringType(),
    quantity=LongType(),
    invoice_ts=TimestampNTZType(),
    price=DoubleType(),
    customer_id=LongType(),
    country=StringType(),
)
# Deduplication key: lines that match on all eight business columns are duplicates.
LINE_COLUMNS = tuple(LINE_SCHEMA.names)

RECEIVED_LINE_SCHEMA = extend(LINE_SCHEMA, received_at=TimestampNTZType())
LEDGER_LINE_SCHEMA = extend(LINE_SCHEMA, revenue=DoubleType())
LEDGER_COLUMNS = tuple(LEDGER_LINE_SCHEMA.names)
CLEAN_LINE_SCHEMA = extend(
    LINE_SCHEMA,
    year=IntegerType(),
    month=IntegerType(),
    day_name=StringType(),
    hour=IntegerType(),
    revenue=DoubleType(),
)

ARCHIVED_FILE_SCHEMA = extend(file_path=StringType(), file_bytes=BinaryType())
ACCOUNT_TIER_SCHEMA = extend(
    customer_id=LongType(), sales_tier=StringType(), mailing_group=StringType()
)
PRODUCT_RANGE_SCHEMA = extend(description=StringType(), range_name=StringType())
DEMAND_PLAN_SCHEMA = extend(
    stock_code=StringType(),
    plan_date=DateType(),
    target_name=StringType(),
    model_name=StringType(),
    forecast=DoubleType(),
)


class InsufficientDataError(ValueError):
    """Raised when the input is well formed but has too few rows or days for the job."""


def enforce_schema(df: DataFrame, columns: Sequence[str] = LEDGER_COLUMNS) -> DataFrame:
    """Select ``columns`` from cleaned lines and cast them to their ledger schema types.

    Raises ``ValueError`` if a column is missing or a value cannot be cast, and
    ``InsufficientDataError`` if the input is empty.
    """
    if missing_columns := sorted(set(columns) - set(df.columns)):
        raise ValueError(
            f"The input lacks required columns: {', '.join(missing_columns)}"
        )
    if df.isEmpty():
        raise InsufficientDataError("The input has no rows")
    expected_types = {
        field.name: field.dataType
        for field in LEDGER_LINE_SCHEMA
        if field.name in columns
    }
    casts = {
        name: F.col(name).try_cast(dtype)
        for name, dtype in expected_types.items()
        if df.schema[name].dataType != dtype
    }
    if casts:
        failure_counts = df.agg(
            *(F.count(name) - F.count(cast_expr) for name, cast_expr in casts.items())
        ).first()
        if invalid_columns := [
            name for name, failure_count in zip(casts, failure_counts) if failure_count
        ]:
            raise ValueError(
                f"The input has unreadable values in: {', '.join(invalid_columns)}"
            )
    return df.withColumns(casts).selectExpr(*expected_types)
