"""Data quality reports on raw and clean lines."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.numeric import coalesce_zero, percent, rounded_ratio, stable_sum
from tillwise.operators import outliers
from tillwise.operators.cleaning import has_customer, is_cancelled, is_positive
from tillwise.operators.frames import alias_columns, explode_rows
from tillwise.session import small_tasks
from tillwise.sources.storage import checkpoint

CLEANING_STEPS = (
    "Remove cancellations",
    "Remove duplicates",
    "Require a customer",
    "Require positive quantity and price",
    "Remove quantity and price outliers",
    "Derive time parts and revenue",
)


def _weighted_count(weight: str, condition: Column | None = None) -> Column:
    return coalesce_zero(
        F.sum(weight if condition is None else F.when(condition, F.col(weight)))
    )


def table_profile(df: DataFrame) -> DataFrame:
    """Return each column's data type and its ``non_null`` and ``missing`` counts, in a single pass."""
    column_profiles = [
        {
            "column_name": F.lit(name),
            "data_type": F.lit(dtype),
            "non_null": F.count(name),
            "missing": F.count_if(F.isnull(name)),
        }
        for name, dtype in df.dtypes
    ]
    return df.agg(explode_rows(*column_profiles))


def missing_report(df: DataFrame) -> DataFrame:
    """Return the table profile with ``missing_pct`` and a ``position`` ranked by descending null count."""
    missing = F.col("missing")
    return table_profile(df).withColumns(
        {
            "missing_pct": rounded_ratio(100 * missing, missing + F.col("non_null"), 2),
            "position": F.row_number().over(
                Window.orderBy(missing.desc(), "column_name")
            ),
        }
    )


def validate_output(lines: DataFrame) -> DataFrame:
    """Return one row of validation metrics for a clean table.

    ``passed`` is true if there are no nulls and all revenue is positive.
    """
    null_count_sql = " + ".join(f"int(`{name}` IS NULL)" for name in lines.columns)
    deduplicated = lines.groupBy(*lines.columns).agg(F.count("*").alias("copies"))
    weighted = deduplicated.selectExpr(
        "*", f"copies * ({null_count_sql}) AS nulls", "copies * revenue AS amount"
    )
    metrics = alias_columns(
        row_count=_weighted_count("copies"),
        null_cells=_weighted_count("nulls"),
        duplicate_rows=_weighted_count("copies") - F.count("*"),
        negative_quantity_rows=_weighted_count("copies", F.col("quantity") < 0),
        negative_price_rows=_weighted_count("copies", F.col("price") < 0),
        nonpositive_revenue_rows=_weighted_count("copies", F.col("revenue") <= 0),
        customers=F.count_distinct("customer_id"),
        stock_codes=F.count_distinct("stock_code"),
        first_ts=F.min("invoice_ts"),
        last_ts=F.max("invoice_ts"),
        total_revenue=coalesce_zero(stable_sum("amount")),
    )
    return weighted.agg(*metrics).withColumn(
        "passed", F.expr("null_cells + nonpositive_revenue_rows = 0")
    )


class CleaningAudit:
    """Reports on data quality issues in raw lines and the effect of each cleaning step.

    The output of ``deduplicate_with_counts`` is scanned once and aggregated into ``copies`` (raw row
    count) and ``rows`` (distinct line count) by rule outcome, quantity and price. The aggregate is
    checkpointed and is the only input to every report.
    """

    def __init__(self, distinct_lines: DataFrame):
        rule_flags = alias_columns(cancelled=is_cancelled(), identified=has_customer())
        with small_tasks(distinct_lines):
            self._tally = checkpoint(
                distinct_lines.groupBy(*rule_flags, "quantity", "price").agg(
                    F.sum("copies").alias("copies"), F.count("*").alias("rows")
                )
            )

    @cached_property
    def _sales(self) -> DataFrame:
        sales = self._tally.filter(
            ~F.col("cancelled") & F.col("identified") & is_positive()
        )
        return sales.select("quantity", "price", "rows")

    @cached_property
    def fences(self) -> list[outliers.Fence]:
        return outliers.iqr_fences(self._sales)

    def fence_report(self) -> DataFrame:
        return outliers.fence_report(self._sales, self.fences)

    def box_stats(self) -> DataFrame:
        return outliers.box_stats_before_and_after(self._sales, self.fences)

    def consistency(self) -> DataFrame:
        """Return one row with the number of raw rows violating each rule. The counts can overlap."""
        quantity = F.col("quantity")
        price = F.col("price")
        counts = alias_columns(
            total_rows=_weighted_count("copies"),
            cancelled=_weighted_count("copies", F.col("cancelled")),
            negative_quantity=_weighted_count("copies", quantity < 0),
            zero_quantity=_weighted_count("copies", quantity == 0),
            nonpositive_price=_weighted_count("copies", price <= 0),
            negative_price=_weighted_count("copies", price < 0),
            duplicates=_weighted_count("copies") - _weighted_count("rows"),
        )
        return self._tally.agg(*counts)

    def _rows_left(self, *extra_rules: Column) -> list[Column]:
        """Build ``left_N`` aggregates counting the rows remaining after step N; ``left_0`` is the raw count."""
        condition = ~F.col("cancelled")
        remaining_counts = [
            _weighted_count("copies"),
            _weighted_count("copies", condition),
            _weighted_count("rows", condition),
        ]
        for rule in (F.col("identified"), is_positive(), *extra_rules):
            condition = condition & rule
            remaining_counts.append(_weighted_count("rows", condition))
        return [
            count.alias(f"left_{step}") for step, count in enumerate(remaining_counts)
        ]

    def funnel(self) -> DataFrame:
        """Return the row counts before and after each cleaning step."""
        remaining_counts = self._tally.agg(
            *self._rows_left(outliers.inside(self.fences), F.lit(True))
        )
        steps = [
            {
                "step_no": F.lit(step_no),
                "step": F.lit(label),
                "rows_before": F.col(f"left_{step_no - 1}"),
                "rows_after": F.col(f"left_{step_no}"),
            }
            for step_no, label in enumerate(CLEANING_STEPS, start=1)
        ]
        removed = F.col("rows_before") - F.col("rows_after")
        removal_metrics = {
            "removed": removed,
            "pct_of_step": rounded_ratio(100 * removed, F.col("rows_before"), 2),
            "pct_of_raw": rounded_ratio(100 * removed, F.col("left_0"), 2),
        }
        return (
            remaining_counts.select("left_0", explode_rows(*steps))
            .withColumns(removal_metrics)
            .drop("left_0")
        )

    def scorecard(self) -> DataFrame:
        """Return the pass rate per quality dimension, before and after the first four cleaning steps."""
        raw_pass_counts = {
            "Consistency": _weighted_count("copies", ~F.col("cancelled")),
            "Uniqueness": _weighted_count("rows"),
            "Completeness": _weighted_count("copies", F.col("identified")),
            "Validity": _weighted_count("copies", is_positive()),
        }
        dimensions = [
            {
                "dimension": F.lit(name),
                "before_pct": percent(name, "left_0"),
                "after_pct": F.when(F.col("left_4") > 0, 100.0),
                "rows_removed": F.col(f"left_{step - 1}") - F.col(f"left_{step}"),
            }
            for step, name in enumerate(raw_pass_counts, start=1)
        ]
        return self._tally.agg(
            *self._rows_left(), *alias_columns(**raw_pass_counts)
        ).select(explode_rows(*dimensions))
