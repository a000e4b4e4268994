"""Evaluate the planners' stored per-product forecasts against actual sales."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.forecasting import evaluation
from tillwise.functions.numeric import stable_sum
from tillwise.functions.text import strip
from tillwise.operators.daily import (
    PRODUCT_KEYS,
    RECENT_DAYS,
    last_sale_date,
    unpivot_targets,
)
from tillwise.operators.frames import scalar_aggregate

BASELINE_PLAN = "baseline"

_PLAN_COLUMN_NAMES = {"target": "target_name", "model": "model_name"}
_DATED_PLAN_COLUMN_NAMES = _PLAN_COLUMN_NAMES | {"date": "plan_date"}


class PlanReview:
    """Evaluate demand plans. Dates up to the last sale date are ``holdout``; later dates are ``future``."""

    def __init__(self, plans: DataFrame, lines: DataFrame):
        self._lines = lines
        self._last_date = last_sale_date(lines)
        forecasts = plans.filter("forecast IS NOT NULL").selectExpr(
            "stock_code",
            "target_name AS target",
            "plan_date AS date",
            "model_name AS model",
            "forecast",
        )
        self._plans = forecasts.distinct()
        self._future = self._plans.filter(F.col("date") > self._last_date)

    def _with_actuals(self, df: DataFrame, since: Column) -> DataFrame:
        """Left join ``actual`` values on product, target and date, filling days without sales with 0."""
        daily_sales = (
            self._lines.withColumns(
                {"stock_code": strip("stock_code"), "date": F.to_date("invoice_ts")}
            )
            .filter(F.col("date") >= since)
            .groupBy("stock_code", "date")
            .agg(
                stable_sum("revenue").alias("daily_revenue"),
                F.count_distinct("invoice").cast("double").alias("daily_order_volume"),
            )
        )
        actuals = unpivot_targets(daily_sales, PRODUCT_KEYS, "actual")
        return df.join(actuals, ["stock_code", "target", "date"], "left").fillna(
            {"actual": 0.0}
        )

    def _metrics(self) -> DataFrame:
        holdout = self._plans.filter(F.col("date") <= self._last_date)
        holdout_with_actuals = self._with_actuals(
            holdout, since=scalar_aggregate(self._plans, F.min("date"))
        )
        return evaluation.forecast_metrics(
            holdout_with_actuals, [*PRODUCT_KEYS, "target", "model"]
        )

    def metrics(self) -> DataFrame:
        """Return each model's error metrics on its own holdout dates."""
        return self._metrics().withColumnsRenamed(_PLAN_COLUMN_NAMES)

    def selected(self) -> DataFrame:
        """Return the best model's future forecasts for each product and target."""
        best_models = evaluation.select_model(
            self._metrics(), PRODUCT_KEYS, BASELINE_PLAN
        )
        best_forecasts = evaluation.selected_forecast(self._future, best_models)
        return best_forecasts.withColumnsRenamed(_DATED_PLAN_COLUMN_NAMES)

    def summary(self) -> DataFrame:
        return evaluation.forecast_summary(
            self._future, PRODUCT_KEYS
        ).withColumnsRenamed(_PLAN_COLUMN_NAMES)

    def preview(self) -> DataFrame:
        return evaluation.forecast_preview(
            self._future, PRODUCT_KEYS
        ).withColumnsRenamed(_DATED_PLAN_COLUMN_NAMES)

    def highlights(self) -> DataFrame:
        return evaluation.forecast_highlights(
            self._future, PRODUCT_KEYS
        ).withColumnsRenamed(_PLAN_COLUMN_NAMES)

    def comparison(self, history_days: int = RECENT_DAYS) -> DataFrame:
        """Return all plans together with the last ``history_days`` days of actuals for each product and target."""
        since = F.date_sub(self._last_date, history_days - 1)
        series = (
            self._plans.select("stock_code", "target")
            .distinct()
            .withColumn("since", since)
        )
        date_spine = series.withColumn(
            "date",
            F.explode(F.sequence("since", F.date_add("since", history_days - 1))),
        )
        phase = F.when(F.col("date") <= self._last_date, "holdout").otherwise("future")
        comparison_df = evaluation.forecast_comparison(
            self._with_actuals(date_spine, since),
            self._plans.withColumn("phase", phase),
            PRODUCT_KEYS,
        )
        return comparison_df.withColumnsRenamed(_PLAN_COLUMN_NAMES)
