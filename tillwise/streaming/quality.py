"""Data quality metrics for the raw feed, by arrival date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType

from tillwise.operators.cleaning import has_customer, is_cancelled
from tillwise.schema import LINE_COLUMNS, extend
from tillwise.streaming.line_log import (
    append_to_log,
    define_line_log,
    read_duplicate_candidates,
)
from tillwise.streaming.store import Batch, IncrementalTable, Subtable

LATE_AFTER_HOURS = 24


def _build_quality_rules() -> dict[str, Column]:
    return {
        "total_rows": F.lit(True),
        "cancelled": is_cancelled(),
        "missing_customer": ~has_customer(),
        "nonpositive_quantity": F.expr("quantity <= 0"),
        "nonpositive_price": F.expr("price <= 0"),
        "late_rows": F.expr(
            f"received_at - invoice_ts > INTERVAL {LATE_AFTER_HOURS} HOURS"
        ),
    }


def _sum_by_day(counts: DataFrame) -> DataFrame:
    sums = [
        F.sum(name).alias(name) for name in counts.columns if name != "received_date"
    ]
    return counts.groupBy("received_date").agg(*sums)


_FIRST_SEEN_LOG = define_line_log("originals")
_COUNT_DELTAS_TABLE = Subtable("changes", order=["received_date"], combine=_sum_by_day)


class FeedQuality(IncrementalTable):
    """Counts of invalid, late and duplicate rows per ``received_date``. Each batch appends count deltas.

    A day's duplicates are its total rows minus its *originals*, the lines first received that day. If a batch has
    an earlier copy of a known line, the original is reassigned to the earlier day, so batch order does not matter.
    """

    def update(self, batch: Batch, rows: DataFrame) -> None:
        dated_rows = rows.withColumn("received_date", F.to_date("received_at"))
        incoming_lines = dated_rows.selectExpr(
            *LINE_COLUMNS, "received_date", "CAST(NULL AS DATE) AS displaced_date"
        )
        logged_lines = read_duplicate_candidates(batch, _FIRST_SEEN_LOG, incoming_lines)
        first_seen_updates = (
            incoming_lines.union(
                logged_lines.withColumn("displaced_date", F.col("received_date"))
            )
            .groupBy(*LINE_COLUMNS)
            .agg(
                F.min("received_date").alias("received_date"),
                F.min("displaced_date").alias("displaced_date"),
            )
            .filter("received_date IS DISTINCT FROM displaced_date")
        )
        first_seen_deltas = append_to_log(
            batch, _FIRST_SEEN_LOG, first_seen_updates
        ).selectExpr(
            "stack(2, received_date, 1, displaced_date, -1) AS (received_date, originals)"
        )
        flags = dated_rows.select(
            "received_date",
            *(
                rule.cast("int").alias(name)
                for name, rule in _build_quality_rules().items()
            ),
        )
        deltas = flags.unionByName(
            first_seen_deltas.dropna(), allowMissingColumns=True
        ).fillna(0)
        batch.append(_COUNT_DELTAS_TABLE, _sum_by_day(deltas))

    def current(self) -> DataFrame:
        schema = extend(
            received_date=DateType(),
            **dict.fromkeys([*_build_quality_rules(), "originals"], LongType()),
        )
        totals = _sum_by_day(self.snapshot().read(_COUNT_DELTAS_TABLE, schema))
        return totals.withColumn("duplicates", F.expr("total_rows - originals")).drop(
            "originals"
        )
