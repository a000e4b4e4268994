"""Tukey (IQR) fences, box plot statistics and z-score anomaly detection."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.numeric import (
    coalesce_zero,
    percent,
    money_sort_key,
    is_non_constant,
)
from tillwise.operators.frames import (
    alias_columns,
    scalar_aggregate,
    explode_rows,
    scalar_struct,
)
from tillwise.operators.quantiles import exact_quantiles
from tillwise.operators.ranking import top_n
from tillwise.session import small_tasks
from tillwise.sources.storage import checkpoint

OUTLIER_COLUMNS = ("quantity", "price")
IQR_MULTIPLIER = 1.5
ANOMALY_Z_THRESHOLD = 3.0


@dataclass(frozen=True)
class Fence:
    """The accepted range of one column. Quartiles and bounds are None if computed from empty input."""

    column: str
    q1: float | None = None
    q3: float | None = None
    lower: float | None = None
    upper: float | None = None

    @classmethod
    def around(
        cls, column: str, q1: float | None, q3: float | None, reach: float
    ) -> "Fence":
        if q1 is None:
            return cls(column)
        return cls(column, q1, q3, q1 - reach * (q3 - q1), q3 + reach * (q3 - q1))

    def holds(self) -> Column:
        return F.col(self.column).between(self.lower, self.upper)


def inside(fences: Sequence[Fence]) -> Column:
    return reduce(and_, (fence.holds() for fence in fences), F.lit(True))


def joint_value_counts(
    lines: DataFrame, columns: Sequence[str] = OUTLIER_COLUMNS
) -> DataFrame:
    """Count ``rows`` per combination of values and checkpoint the result, so all fences share one scan."""
    with small_tasks(lines):
        return checkpoint(lines.groupBy(*columns).agg(F.count("*").alias("rows")))


def iqr_fences(
    counts: DataFrame,
    columns: Sequence[str] = OUTLIER_COLUMNS,
    reach: float = IQR_MULTIPLIER,
) -> list[Fence]:
    """Compute exact fences from ``joint_value_counts``. Each uses only the rows within the preceding fences."""
    fences: list[Fence] = []
    for column in columns:
        values = (
            counts.filter(inside(fences))
            .select(F.col(column).alias("value"), "rows")
            .dropna()
        )
        quartiles = exact_quantiles(values).first()
        fences.append(Fence.around(column, quartiles.q1, quartiles.q3, reach))
    return fences


def approx_iqr_fences(
    lines: DataFrame,
    columns: Sequence[str] = OUTLIER_COLUMNS,
    reach: float = IQR_MULTIPLIER,
    rank_error: float = 1e-4,
) -> list[Fence]:
    """Compute approximate fences from quantile sketches, whose size is independent of column cardinality."""
    fences: list[Fence] = []
    for column in columns:
        approx_quartiles = F.percentile_approx(
            F.col(column).cast("double"), [0.25, 0.75], int(1 / rank_error)
        )
        quartiles = lines.filter(inside(fences)).agg(approx_quartiles).first()[0] or (
            None,
            None,
        )
        fences.append(Fence.around(column, *quartiles, reach))
    return fences


def iqr_filter(
    lines: DataFrame,
    columns: Sequence[str] = OUTLIER_COLUMNS,
    reach: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Keep the lines within the exact fences of ``columns``, bounds inclusive."""
    return lines.filter(
        inside(iqr_fences(joint_value_counts(lines, columns), columns, reach))
    )


def fence_report(counts: DataFrame, fences: Sequence[Fence]) -> DataFrame:
    """Return one row per fence, with exact row counts before and after it is applied."""

    def count_rows_within(applied_fences: Sequence[Fence]) -> Column:
        return coalesce_zero(F.sum(F.when(inside(applied_fences), F.col("rows"))))

    report_rows = [
        {
            "column_name": F.lit(fence.column),
            "q1": F.lit(fence.q1).cast("double"),
            "q3": F.lit(fence.q3).cast("double"),
            "lower_fence": F.lit(fence.lower).cast("double"),
            "upper_fence": F.lit(fence.upper).cast("double"),
            "rows_in": count_rows_within(fences[:index]),
            "rows_kept": count_rows_within(fences[: index + 1]),
        }
        for index, fence in enumerate(fences)
    ]
    return counts.agg(explode_rows(*report_rows))


def box_stats(
    counts: DataFrame, keys: Sequence[str], reach: float = IQR_MULTIPLIER
) -> DataFrame:
    """Compute quartiles, whiskers and outlier count per key from materialized ``value`` and ``rows`` counts."""
    value = F.col("value")
    margin = reach * (F.col("q3") - F.col("q1"))
    is_inlier = value.between(F.col("q1") - margin, F.col("q3") + margin)
    return (
        counts.join(exact_quantiles(counts, keys), list(keys))
        .groupBy(*keys, "n", "q1", "median", "q3")
        .agg(
            F.min(F.when(is_inlier, value)).alias("lower_whisker"),
            F.max(F.when(is_inlier, value)).alias("upper_whisker"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("rows"))).alias("outliers"),
        )
    )


def box_stats_before_and_after(counts: DataFrame, fences: Sequence[Fence]) -> DataFrame:
    """Compute box plot statistics for each fence's column, ``before`` and ``after`` outlier removal."""
    counts_by_stage = counts.withColumn("stage", F.lit("before")).union(
        counts.filter(inside(fences)).withColumn("stage", F.lit("after"))
    )
    columns = alias_columns(
        **{fence.column: F.col(fence.column).cast("double") for fence in fences}
    )
    values = counts_by_stage.unpivot(
        ["stage", "rows"], columns, "column_name", "value"
    ).dropna()
    return box_stats(values, ["stage", "column_name"])


def anomaly_threshold(
    column: str = "revenue", z_threshold: float = ANOMALY_Z_THRESHOLD
) -> Column:
    """Return an aggregate for the mean plus ``z_threshold`` sample standard deviations; null for under two values."""
    upper_bound = F.avg(column) + z_threshold * F.stddev_samp(column)
    return F.when(is_non_constant(column), upper_bound).when(
        F.count(column) > 1, F.max(column)
    )


def flag_anomalies(
    lines: DataFrame, column: str = "revenue", z_threshold: float = ANOMALY_Z_THRESHOLD
) -> DataFrame:
    """Add the global ``threshold`` and an ``is_anomaly`` flag for values strictly above it."""
    with_threshold = lines.withColumn(
        "threshold", scalar_aggregate(lines, anomaly_threshold(column, z_threshold))
    )
    return with_threshold.withColumn(
        "is_anomaly", F.coalesce(F.col(column) > F.col("threshold"), F.lit(False))
    )


def anomaly_summary(
    lines: DataFrame, column: str = "revenue", z_threshold: float = ANOMALY_Z_THRESHOLD
) -> DataFrame:
    """Return a single row with the ``threshold``, the number of ``anomalies`` and ``anomaly_pct`` of all lines."""
    return flag_anomalies(lines, column, z_threshold).agg(
        F.max("threshold").alias("threshold"),
        F.count_if("is_anomaly").alias("anomalies"),
        percent(F.count_if("is_anomaly"), F.count("*")).alias("anomaly_pct"),
    )


def filter_anomalies(
    lines: DataFrame, summary: DataFrame, column: str = "revenue"
) -> DataFrame:
    """Keep the lines above the ``anomaly_summary`` threshold, adding ``threshold`` and ``anomaly_pct``."""
    summary_struct = scalar_struct(summary)
    with_threshold = lines.withColumns(
        {name: summary_struct[name] for name in ("threshold", "anomaly_pct")}
    )
    return with_threshold.filter(F.col(column) > F.col("threshold"))


def top_lines_by_revenue(lines: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` lines by revenue."""
    output_columns = [
        "invoice_ts",
        "description",
        "quantity",
        "price",
        "revenue",
        "country",
    ]
    tiebreakers = [
        F.asc_nulls_last(name) for name in output_columns if name != "revenue"
    ]
    return top_n(
        lines.select(*output_columns),
        n,
        [money_sort_key("revenue").desc(), *tiebreakers],
    )


def top_anomalies(lines: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` anomalous lines by revenue."""
    return top_lines_by_revenue(flag_anomalies(lines).filter("is_anomaly"), n)
