"""DataFrame helpers for global aggregates, literal tables and fixed category sets."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column with its keyword name, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def scalar_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return a global aggregate of ``df`` as a scalar subquery, usable on every row without a join."""
    return df.agg(aggregate).scalar()


def scalar_struct(df: DataFrame) -> Column:
    """Convert a DataFrame of at most one row to a struct-valued scalar subquery; null if it is empty."""
    return df.select(F.struct(*df.columns)).scalar()


def line_count(weight: str | None) -> Column:
    """Return an aggregate that counts lines: the sum of the ``weight`` column if given, else the row count."""
    return F.coalesce(F.sum(weight), F.lit(0)) if weight else F.count("*")


def global_window_sum(column: str) -> Column:
    """Sum a column over an unpartitioned window. Only for small DataFrames, as it runs in a single task."""
    return F.sum(column).over(Window.partitionBy())


def explode_rows(*rows: dict[str, Column]) -> Column:
    """Return a generator expression that explodes each input row into one output row per mapping."""
    return F.inline(F.array(*(F.struct(*alias_columns(**row)) for row in rows)))


def projection_barrier(**columns: Column) -> Column:
    """Wrap expensive columns in a generator so the optimizer cannot inline them into downstream filters."""
    return explode_rows(columns)


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so that reading it starts no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def fill_missing_categories(
    report: DataFrame, categories: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Left-join ``categories`` to ``report`` on the first ``ddl`` column. Missing categories get null measures."""
    categories_df = create_literal_table(report.sparkSession, categories, ddl)
    return categories_df.join(report, categories_df.columns[0], "left")


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver. Raise rather than truncate if it has more than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"More than {limit} {description}")
    return rows
