"""Sales by month, weekday and hour. Window functions here only run on small calendar-level aggregates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.calendar import (
    DAY_NAMES,
    hour_label,
    month_label,
    month_start,
    weekday_name,
)
from tillwise.functions.numeric import stable_sum, money_sort_key
from tillwise.operators.frames import create_literal_table, explode_rows


def monthly_revenue(lines: DataFrame) -> DataFrame:
    """Return the revenue and distinct invoice count for each month present in the data."""
    return (
        lines.filter("invoice_ts IS NOT NULL")
        .groupBy(month_start("invoice_ts").alias("month_start"))
        .agg(
            stable_sum("revenue").alias("revenue"),
            F.count_distinct("invoice").alias("orders"),
        )
    )


def monthly_trend(lines: DataFrame, window_size: int = 3) -> DataFrame:
    """Return monthly revenue with rolling averages over the last ``window_size`` rows.

    ``rolling_avg`` is null until the window is full; ``rolling_avg_partial`` includes partial windows.
    """
    trailing_window = Window.orderBy("month_start").rowsBetween(1 - window_size, 0)
    rolling_avg = F.avg("revenue").over(trailing_window)
    return monthly_revenue(lines).withColumns(
        {
            "rolling_avg": F.when(
                F.count("*").over(trailing_window) == window_size, rolling_avg
            ),
            "rolling_avg_partial": rolling_avg,
        }
    )


def period_totals(lines: DataFrame) -> DataFrame:
    """Aggregate ``lines`` and ``revenue`` by month, weekday and hour in a single pass.

    ``period`` is the period type, ``slot`` is the sort key within that type and ``label`` is the
    display name. Periods with no lines are omitted.
    """
    hourly_totals = (
        lines.filter("invoice_ts IS NOT NULL")
        .groupBy(
            F.to_date("invoice_ts").alias("date"), F.hour("invoice_ts").alias("hour")
        )
        .agg(F.count("*").alias("lines"), stable_sum("revenue").alias("revenue"))
    )
    period_keys = explode_rows(
        {
            "period": F.lit("month"),
            "slot": F.unix_date(month_start("date")),
            "label": month_label("date"),
        },
        {
            "period": F.lit("weekday"),
            "slot": F.weekday("date"),
            "label": weekday_name(F.weekday("date")),
        },
        {"period": F.lit("hour"), "slot": F.col("hour"), "label": hour_label("hour")},
    )
    return (
        hourly_totals.select(period_keys, "lines", "revenue")
        .groupBy("period", "slot", "label")
        .agg(F.sum("lines").alias("lines"), stable_sum("revenue").alias("revenue"))
    )


def revenue_by_day_and_hour(totals: DataFrame) -> DataFrame:
    """Return revenue by weekday and by hour from the output of ``period_totals``.

    All seven weekdays are included, with null revenue if they have no sales. Hours with no sales are omitted.
    """
    weekdays = create_literal_table(
        totals.sparkSession,
        [("weekday", slot, name, None) for slot, name in enumerate(DAY_NAMES)],
        "period string, slot int, label string, revenue double",
    )
    observed = totals.filter("period != 'month'").drop("lines")
    grouped = observed.unionByName(weekdays).groupBy("period", "slot", "label")
    return grouped.agg(F.max("revenue").alias("revenue"))


def peak_periods(totals: DataFrame) -> DataFrame:
    """Return the best and worst month and weekday, and the best hour, by revenue.

    Expects the output of ``period_totals``. Ties are broken by the earliest period.
    """

    def build_finding(prefix: str, sort_key: Column) -> dict[str, Column]:
        top_period = F.min_by(F.struct("label", "revenue"), F.struct(sort_key, "slot"))
        name = F.concat(F.lit(prefix), "period")
        return {
            "finding": name,
            "label": top_period["label"],
            "revenue": top_period["revenue"],
        }

    findings = explode_rows(
        build_finding("best_", -money_sort_key("revenue")),
        build_finding("worst_", money_sort_key("revenue")),
    )
    return (
        totals.groupBy("period")
        .agg(findings)
        .drop("period")
        .filter("finding != 'worst_hour'")
    )
