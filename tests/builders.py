"""Builders for small test datasets. All shops, customers and products are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.schema import LEDGER_LINE_SCHEMA, LINE_SCHEMA, RECEIVED_LINE_SCHEMA
from tillwise.sources.tables import INPUT_SCHEMAS

MONDAY = datetime(2024, 1, 1, 10, 0)
# A local time that does not exist in the test session's time zone because of the DST transition.
DST_GAP_TIME = datetime(2024, 3, 31, 1, 30)
EXPORT_HEADER = (
    "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country"
)


def line(day: float = 0, **overrides) -> dict:
    """Build a default sales line dated ``day`` days after ``MONDAY``, with ``overrides`` applied."""
    row = {
        "invoice": "1",
        "stock_code": "A1",
        "description": "RED BAG",
        "quantity": 1,
        "invoice_ts": MONDAY + timedelta(days=day),
        "price": 1.0,
        "customer_id": 11,
        "country": "United Kingdom",
        "received_at": MONDAY + timedelta(days=day, hours=1),
    } | overrides
    has_amount = row["quantity"] is not None and row["price"] is not None
    return {"revenue": row["quantity"] * row["price"] if has_amount else None} | row


def _to_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_raw_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, LINE_SCHEMA), LINE_SCHEMA)


def make_received_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        _to_arrow_table(rows, RECEIVED_LINE_SCHEMA), RECEIVED_LINE_SCHEMA
    )


def ledger(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        _to_arrow_table(rows, LEDGER_LINE_SCHEMA), LEDGER_LINE_SCHEMA
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            _to_arrow_table(rows, INPUT_SCHEMAS[name]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_file_per_row(data_dir: Path, rows: list[dict]) -> str:
    """Write ``invoice_lines`` with one Parquet file per row and return the data directory."""
    table_dir = data_dir / "invoice_lines.parquet"
    table_dir.mkdir(parents=True)
    for index, row in enumerate(rows):
        pq.write_table(
            _to_arrow_table([row], RECEIVED_LINE_SCHEMA),
            table_dir / f"part-{index}.parquet",
        )
    return str(data_dir)


def write_file_tree(root_dir: Path, files: dict[str, bytes]) -> str:
    for path, content in files.items():
        (root_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (root_dir / path).write_bytes(content)
    return str(root_dir)


def read_archived_files(data_dir: str, table: str) -> dict[str, bytes]:
    return {
        row["file_path"]: row["file_bytes"]
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    }


def generate_sales_lines(
    days: int, seed: int = 0, first_day: int = 0, **overrides
) -> list[dict]:
    """Generate random sales lines that peak on Thursdays. Saturdays have no sales unless they are the last day."""
    rng, rows = random.Random(seed), []
    for day in range(first_day, days):
        for order in range((3, 3, 4, 7, 3, int(day == days - 1), 2)[day % 7]):
            customer_fields = {
                "customer_id": rng.randrange(40),
                "country": rng.choice(["United Kingdom", *"PQRS"]),
            }
            for product in rng.sample(range(12), rng.randint(1, 3)):
                product_fields = {
                    "stock_code": f"P{product}",
                    "description": f"TIN NO {product}",
                    "price": 1 + product / 4,
                }
                sale = (
                    {"invoice": f"{day}-{order}", "quantity": rng.randint(1, 6)}
                    | customer_fields
                    | product_fields
                    | overrides
                )
                rows.append(line(day + order / 24, **sale))
    return rows


def to_export_csv(rows: list[dict]) -> bytes:
    """Serialize rows in the raw CSV export format. Values must not require quoting."""
    csv_lines = [EXPORT_HEADER]
    for row in rows:
        timestamp = row["invoice_ts"] and row["invoice_ts"].strftime("%m/%d/%Y %H:%M")
        values = ((row | {"invoice_ts": timestamp})[name] for name in LINE_SCHEMA.names)
        csv_lines.append(
            ",".join("" if value is None else str(value) for value in values)
        )
    return "\n".join(csv_lines).encode("latin-1")


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = df.select(*columns or "*").collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
