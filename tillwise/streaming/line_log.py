"""Logs of distinct lines, laid out so that a batch can be deduplicated without scanning the full history.

Duplicates have the same sale timestamp. A log is partitioned by month and sorted by sale hour, so lookups
narrow the scan to the batch's hours using partition pruning and Parquet statistics and dictionaries.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.calendar import month_start
from tillwise.schema import LINE_COLUMNS
from tillwise.streaming.store import Batch, Subtable

# Upper limit on the number of lines whose 8-byte hashes are broadcast.
BROADCAST_LINES = 2_000_000
# A batch is sparse if, in the hours that overlap a log, it has less than this fraction of the log's line count.
_SPARSE_HOUR_RATIO = 0.125

_SaleHour = tuple[date | None, int | None]


def define_line_log(name: str) -> Subtable:
    return Subtable(name, order=["sale_hour"], partition_by=["sale_month"])


def isin_null_safe(column: str, values: Collection[int | date | None]) -> Column:
    """Build a null-safe ``isin`` as a single SQL expression, regardless of the number of values."""
    literals = [
        f"DATE'{value}'" if isinstance(value, date) else str(value)
        for value in values
        if value is not None
    ]
    return F.expr(
        f"{column} IN ({', '.join(sorted(literals)) or 'NULL'}) OR ({column} IS NULL AND {None in values})"
    )


def _with_sale_hour(lines: DataFrame) -> DataFrame:
    epoch_hour = 24 * F.unix_date(F.to_date("invoice_ts")) + F.hour("invoice_ts")
    return lines.withColumns(
        {"sale_hour": epoch_hour, "sale_month": month_start("invoice_ts")}
    )


def _count_lines_per_hour(lines: DataFrame) -> dict[_SaleHour, int]:
    return {
        (month, hour): count
        for month, hour, count in lines.groupBy("sale_month", "sale_hour")
        .count()
        .collect()
    }


def _build_hour_filter(hours: Collection[_SaleHour]) -> Column:
    return isin_null_safe("sale_month", {month for month, _ in hours}) & isin_null_safe(
        "sale_hour", [hour for _, hour in hours]
    )


def read_duplicate_candidates(
    batch: Batch, log: Subtable, lines: DataFrame
) -> DataFrame:
    """Read a small subset of ``log`` that includes every duplicate of ``lines``. Both must have the same columns."""
    lines_with_hour = _with_sale_hour(lines)
    batch_counts = (
        _count_lines_per_hour(lines_with_hour)
        if log.name in batch.before.folders
        else {}
    )
    pruned_log = batch.before.read(log, lines_with_hour.schema).filter(
        _build_hour_filter(batch_counts)
    )
    log_counts = _count_lines_per_hour(pruned_log) if batch_counts else {}
    candidates = pruned_log.selectExpr(*lines.columns)

    # A few late rows can pull in many full hours. A broadcast semi join on hashes avoids shuffling those hours.
    # Lines in hours absent from the log have no duplicates there, so they do not count toward the broadcast.
    if sum(batch_counts[hour] for hour in log_counts) >= min(
        BROADCAST_LINES, _SPARSE_HOUR_RATIO * sum(log_counts.values())
    ):
        return candidates
    line_hash = F.xxhash64(*LINE_COLUMNS)
    hashes = F.broadcast(
        lines_with_hour.filter(_build_hour_filter(log_counts)).select(
            line_hash.alias("line_hash")
        )
    )
    return candidates.join(hashes, line_hash == F.col("line_hash"), "left_semi")


def append_to_log(batch: Batch, log: Subtable, lines: DataFrame) -> DataFrame:
    """Append ``lines`` to ``log`` and return them, read back from storage."""
    return batch.append(log, _with_sale_hour(lines)).selectExpr(*lines.columns)


def unseen(rows: DataFrame, existing_rows: DataFrame) -> DataFrame:
    """Return distinct ``rows`` not in ``existing_rows``. Unlike an anti join, this deduplicates before the shuffle."""
    flagged_rows = rows.withColumn("seen", F.lit(False)).unionByName(
        existing_rows.withColumn("seen", F.lit(True))
    )
    return (
        flagged_rows.groupBy(*rows.columns)
        .agg(F.max("seen").alias("seen"))
        .filter("NOT seen")
        .drop("seen")
    )


def append_new_lines(batch: Batch, log: Subtable, lines: DataFrame) -> DataFrame:
    """Append the distinct ``lines`` that are not yet in ``log`` and return them."""
    return append_to_log(
        batch, log, unseen(lines, read_duplicate_candidates(batch, log, lines))
    )
