"""Sales lines, daily series and alerts from a feed of raw lines.

All cleaning rules apply except outlier filtering, whose bounds require the full dataset.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType

from tillwise.functions.numeric import coalesce_zero, safe_divide, stable_sum
from tillwise.operators.cleaning import add_derived_columns, add_revenue, is_sale
from tillwise.operators.daily import SERIES_COLUMNS, prepare_daily_lines
from tillwise.operators.frames import explode_rows
from tillwise.operators.outliers import anomaly_threshold
from tillwise.schema import LEDGER_LINE_SCHEMA, LINE_SCHEMA, LINE_COLUMNS, extend
from tillwise.streaming.line_log import (
    append_new_lines,
    isin_null_safe,
    define_line_log,
    unseen,
)
from tillwise.streaming.store import Batch, IncrementalTable, Subtable

SALES_LOG = define_line_log("sales_lines")
_ALERT_LOG = define_line_log("alerts")

# Map each daily metric to the expression it sums or the column whose distinct values it counts.
_SUM_METRICS = {
    "daily_revenue": "revenue",
    "line_count": "1",
    "daily_quantity": "quantity",
    "price_total": "price",
}
_DISTINCT_COUNT_METRICS = {
    "daily_order_volume": "invoice",
    "unique_customers": "customer_id",
    "unique_stockcodes": "stock_code",
}


def filter_sales_lines(raw_lines: DataFrame) -> DataFrame:
    return raw_lines.filter(is_sale()).select(*LINE_COLUMNS)


class SalesLines(IncrementalTable):
    """Sales lines, deduplicated even when duplicates arrive weeks apart."""

    def update(self, batch: Batch, rows: DataFrame) -> None:
        append_new_lines(batch, SALES_LOG, filter_sales_lines(rows))

    def current(self) -> DataFrame:
        return add_derived_columns(self.snapshot().read(SALES_LOG, LINE_SCHEMA))


class DailySales(IncrementalTable):
    """The seven daily series, overall or grouped by ``keys``, for days with sales.

    Each batch appends daily deltas for its new lines. For distinct counts, the values seen each day are
    stored and only new values increment the count. Stored lines are never re-aggregated.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str] = (),
        series: Sequence[str] = SERIES_COLUMNS,
    ):
        super().__init__(spark, root)
        self.keys, self.series = keys, series
        self._counted = {
            name: column
            for name, column in _DISTINCT_COUNT_METRICS.items()
            if name in series
        }
        self._members = Subtable("day_members", order=["date"])
        self._days = Subtable("days", order=["date"], combine=self._add_up)

    def _add_up(self, deltas: DataFrame) -> DataFrame:
        sums = [
            coalesce_zero(stable_sum(name)).alias(name)
            for name in (*_SUM_METRICS, *self._counted)
        ]
        return deltas.groupBy(*self.keys, "date").agg(*sums)

    def update(self, batch: Batch, rows: DataFrame) -> None:
        new_lines = append_new_lines(
            batch, SALES_LOG, filter_sales_lines(rows).filter("invoice_ts IS NOT NULL")
        )
        lines = prepare_daily_lines(add_revenue(new_lines), self.keys)
        group_keys = [*self.keys, "date"]
        member_exprs = [
            {"series": F.lit(name), "member": F.col(column).cast("string")}
            for name, column in self._counted.items()
        ]
        members = lines.select(*group_keys, explode_rows(*member_exprs)).filter(
            "member IS NOT NULL"
        )
        dates = lines.agg(F.collect_set("date")).first()[0]
        existing_members = batch.before.read(self._members, members.schema).filter(
            isin_null_safe("date", dates)
        )
        new_members = batch.append(self._members, unseen(members, existing_members))
        count_deltas = new_members.selectExpr(
            *group_keys,
            *(f"double(series = '{name}') AS {name}" for name in self._counted),
        )
        sum_deltas = lines.selectExpr(
            *group_keys,
            *(f"double({expr}) AS {name}" for name, expr in _SUM_METRICS.items()),
        )
        batch.append(
            self._days,
            self._add_up(
                sum_deltas.unionByName(count_deltas, allowMissingColumns=True)
            ),
        )

    def current(self) -> DataFrame:
        metric_types = dict.fromkeys([*_SUM_METRICS, *self._counted], DoubleType())
        schema = extend(
            (LINE_SCHEMA[key] for key in self.keys), date=DateType(), **metric_types
        )
        deltas = self.snapshot().read(self._days, schema)
        daily_metrics = self._add_up(deltas).withColumn(
            "avg_unit_price", safe_divide("price_total", "line_count")
        )
        return daily_metrics.select(*self.keys, "date", *self.series)


class DailyMarketSales(DailySales):
    """Revenue, units, lines, orders and customers per country and day."""

    COUNTS = ("daily_quantity", "line_count", "daily_order_volume", "unique_customers")

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, ["country"], ["daily_revenue", *self.COUNTS])

    def current(self) -> DataFrame:
        return (
            super()
            .current()
            .withColumns({name: F.col(name).cast("long") for name in self.COUNTS})
        )


class RevenueAlerts(IncrementalTable):
    """Deduplicated sales lines whose revenue exceeds the anomaly threshold computed from ``closed_lines``."""

    def __init__(self, spark: SparkSession, root: str, closed_lines: DataFrame):
        super().__init__(spark, root)
        self.threshold: float | None = closed_lines.agg(anomaly_threshold()).first()[0]

    def update(self, batch: Batch, rows: DataFrame) -> None:
        sales = add_revenue(filter_sales_lines(rows)).withColumn(
            "threshold", F.lit(self.threshold).cast("double")
        )
        append_new_lines(batch, _ALERT_LOG, sales.filter("revenue > threshold"))

    def current(self) -> DataFrame:
        return self.snapshot().read(
            _ALERT_LOG, extend(LEDGER_LINE_SCHEMA, threshold=DoubleType())
        )
