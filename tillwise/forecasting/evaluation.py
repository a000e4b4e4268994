"""Score forecasts, select the best model and summarize its predictions.

A *forecasts* DataFrame contains the series key columns plus ``target``, ``model``, ``date`` and ``forecast``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.forecasting.features import WARM_UP_DAYS
from tillwise.functions.numeric import percent, stable_sum
from tillwise.operators.daily import with_days_to_end
from tillwise.operators.ranking import top_n_per_group

HOLDOUT_DAYS = 30
HORIZON_DAYS = 30
PREVIEW_DAYS = 7
REPORT_DECIMALS = 2
# The holdout fit needs at least one training day between the warm-up and the holdout.
MIN_BACKTEST_DAYS = WARM_UP_DAYS + HOLDOUT_DAYS + 1


def round_for_report(value: Column | str) -> Column:
    """Round to two decimal places for reporting, using half-even rounding."""
    return F.bround(value, REPORT_DECIMALS)


def holdout_split(
    daily: DataFrame, keys: Sequence[str] = (), days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Add a ``phase`` column: ``holdout`` for the last ``days`` days of each series, otherwise ``train``."""
    phase = F.when(F.col("days_to_end") < days, "holdout").otherwise("train")
    return with_days_to_end(daily, keys).withColumn("phase", phase).drop("days_to_end")


def forecast_metrics(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the scored ``days`` and unrounded MAE, RMSE and WAPE of ``forecast`` against ``actual`` per key.

    If all actuals are 0, WAPE is 0 for an all-zero forecast and infinite otherwise.
    """
    errors = predictions.selectExpr(
        *keys, "abs(actual - forecast) AS error", "abs(actual) AS volume"
    )
    # Stable sums give identical forecasts identical scores, so they tie regardless of row order.
    day_count = F.count("error")
    total_error = stable_sum("error")
    zero_volume_wape = F.when(total_error == 0, 0.0).otherwise(float("inf"))
    return (
        errors.withColumn("squared", F.expr("error * error"))
        .groupBy(*keys)
        .agg(
            day_count.alias("days"),
            F.try_divide(total_error, day_count).alias("mae"),
            F.sqrt(F.try_divide(stable_sum("squared"), day_count)).alias("rmse"),
            F.coalesce(
                percent(total_error, stable_sum("volume")), zero_volume_wape
            ).alias("wape"),
        )
    )


def select_model(metrics: DataFrame, keys: Sequence[str], baseline: str) -> DataFrame:
    """Select the ``model`` with the lowest rounded RMSE, then MAE, per key and target. Ties favour ``baseline``."""
    sort_key = F.struct(
        round_for_report("rmse"),
        round_for_report("mae"),
        F.col("model") != baseline,
        "model",
    )
    return metrics.groupBy(*keys, "target").agg(
        F.min_by("model", sort_key).alias("model")
    )


def selected_forecast(forecasts: DataFrame, selected_models: DataFrame) -> DataFrame:
    """Filter forecasts to the selected models and round the values for reporting."""
    filtered = forecasts.join(selected_models, selected_models.columns, "left_semi")
    return filtered.select(*forecasts.columns).withColumn(
        "forecast", round_for_report("forecast")
    )


def forecast_summary(forecasts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the total, daily mean and peak of each forecast's rounded values."""
    total = stable_sum("forecast")
    day_count = F.count("*")
    return (
        forecasts.withColumn("forecast", round_for_report("forecast"))
        .groupBy(*keys, "target", "model")
        .agg(
            day_count.alias("days"),
            total.alias("total_forecast"),
            (total / day_count).alias("average_daily_forecast"),
            F.max("forecast").alias("peak_day_forecast"),
        )
    )


def forecast_preview(
    forecasts: DataFrame, keys: Sequence[str] = (), days: int = PREVIEW_DAYS
) -> DataFrame:
    """Return the earliest ``days`` dates of each forecast, with values rounded for reporting."""
    earliest_rows = top_n_per_group(
        forecasts, [*keys, "target", "model"], days, [F.asc("date")]
    )
    return earliest_rows.drop("position").withColumn(
        "forecast", round_for_report("forecast")
    )


def forecast_highlights(
    forecasts: DataFrame, keys: Sequence[str] = (), days: int = PREVIEW_DAYS
) -> DataFrame:
    """Return the earliest peak date and the zero-forecast dates within each forecast's preview."""
    zero_dates = F.sort_array(
        F.collect_list(F.when(F.col("forecast") == 0, F.col("date").cast("string")))
    )
    return (
        forecast_preview(forecasts, keys, days)
        .groupBy(*keys, "target", "model")
        .agg(
            F.count("*").alias("preview_days"),
            F.max("date").alias("preview_end"),
            F.min_by("date", F.struct(-F.col("forecast"), "date")).alias("peak_date"),
            F.max("forecast").alias("peak_forecast"),
            F.array_join(zero_dates, ", ").alias("zero_dates"),
        )
    )


def forecast_comparison(
    history: DataFrame, forecasts: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Union the actuals in ``history`` with ``forecasts`` in long format. ``forecasts`` needs a ``phase`` column."""
    actuals = history.selectExpr(
        *keys,
        "target",
        "'history' AS phase",
        "'Actual' AS model",
        "date",
        "actual AS value"
    )
    return actuals.union(
        forecasts.select(*keys, "target", "phase", "model", "date", "forecast")
    )
