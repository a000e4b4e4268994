"""A customer RFM table that is updated incrementally, without reprocessing the closed years."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampNTZType

from tillwise.functions.numeric import stable_sum
from tillwise.operators.cleaning import add_revenue
from tillwise.operators.frames import scalar_aggregate
from tillwise.operators.rfm import recency
from tillwise.schema import extend
from tillwise.streaming.line_log import append_new_lines, unseen
from tillwise.streaming.sales import SALES_LOG, filter_sales_lines
from tillwise.streaming.store import Batch, IncrementalTable, Subtable

_ORDER_SCHEMA = extend(customer_id=LongType(), invoice=StringType())
_CUSTOMER_SCHEMA = extend(
    customer_id=LongType(),
    last_ts=TimestampNTZType(),
    frequency=LongType(),
    monetary=DoubleType(),
)


def _add_up(gains: DataFrame) -> DataFrame:
    return gains.groupBy("customer_id").agg(
        F.max("last_ts").alias("last_ts"),
        F.sum("frequency").alias("frequency"),
        stable_sum("monetary").alias("monetary"),
    )


_ORDERS_TABLE = Subtable("orders", order=["invoice"])
_CUSTOMER_DELTAS_TABLE = Subtable("customers", order=["customer_id"], combine=_add_up)


def _build_invoice_range_filter(orders: DataFrame) -> Column:
    """Build a filter covering all invoices in ``orders``: one range per first character, and one for all non-ASCII."""
    prefix_code = F.least(F.ascii("invoice"), F.lit(128))
    ranges = (
        orders.groupBy(prefix_code).agg(F.min("invoice"), F.max("invoice")).collect()
    )
    return reduce(
        or_,
        (F.col("invoice").between(low, high) for _, low, high in ranges),
        F.lit(False),
    )


def read_candidate_orders(batch: Batch, orders: DataFrame) -> DataFrame:
    """Read stored orders that may match ``orders``. Invoice numbers are sequential, so the scan skips old ones."""
    stored_orders = batch.before.read(_ORDERS_TABLE, _ORDER_SCHEMA)
    return (
        stored_orders.filter(_build_invoice_range_filter(orders))
        if batch.before.version
        else stored_orders
    )


class CustomerRfm(IncrementalTable):
    """Customer RFM metrics. Each batch appends per-customer deltas without reading earlier customer rows.

    Each customer's invoice numbers are stored separately, so an invoice that spans batches is
    counted once. Recency is computed at read time, because every new sale changes it for all customers.
    """

    def start_from(self, closed_lines: DataFrame) -> None:
        """Bootstrap the table from the closed years, unless they have already been loaded."""
        self._run_once("closed-years", lambda batch: self._merge(batch, closed_lines))

    def update(self, batch: Batch, rows: DataFrame) -> None:
        new_lines = append_new_lines(
            batch, SALES_LOG, filter_sales_lines(rows).filter("invoice_ts IS NOT NULL")
        )
        self._merge(batch, add_revenue(new_lines))

    def _merge(self, batch: Batch, lines: DataFrame) -> None:
        orders = lines.select(*_ORDER_SCHEMA.names).filter("invoice IS NOT NULL")
        new_orders = batch.append(
            _ORDERS_TABLE, unseen(orders, read_candidate_orders(batch, orders))
        )
        line_deltas = lines.selectExpr(
            "customer_id",
            "invoice_ts AS last_ts",
            "0L AS frequency",
            "revenue AS monetary",
        )
        order_deltas = new_orders.selectExpr("customer_id", "1L AS frequency")
        batch.append(
            _CUSTOMER_DELTAS_TABLE,
            _add_up(line_deltas.unionByName(order_deltas, allowMissingColumns=True)),
        )

    def current(self) -> DataFrame:
        deltas = self.snapshot().read(_CUSTOMER_DELTAS_TABLE, _CUSTOMER_SCHEMA)
        recency_days = recency(
            F.col("last_ts"), scalar_aggregate(deltas, F.max("last_ts")), offset_days=1
        )
        return _add_up(deltas).select(
            "customer_id",
            "last_ts",
            recency_days.alias("recency"),
            "frequency",
            "monetary",
        )
