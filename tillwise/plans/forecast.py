"""Forecasting job: evaluate two models on a holdout set and publish the best forecast per target."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.forecasting import evaluation
from tillwise.forecasting.baseline import seasonal_naive, seasonal_naive_holdout
from tillwise.forecasting.boosting import fit_boosting
from tillwise.forecasting.evaluation import HOLDOUT_DAYS, MIN_BACKTEST_DAYS
from tillwise.forecasting.features import (
    EXTENDED_FEATURES,
    STANDARD_FEATURES,
    FeatureSet,
)
from tillwise.forecasting.trees import TreeSettings
from tillwise.operators.daily import (
    daily_series,
    recent_history,
    unpivot_targets,
    with_history_days,
)
from tillwise.operators.daily_mix import extended_daily_series
from tillwise.operators.frames import explode_rows
from tillwise.schema import InsufficientDataError, enforce_schema
from tillwise.sources.storage import checkpoint
from tillwise.sources.tables import Tables, write_tables

REQUIRED_COLUMNS = (
    "invoice",
    "stock_code",
    "quantity",
    "invoice_ts",
    "price",
    "customer_id",
    "revenue",
)
BASELINE_MODEL = "Seasonal Naive"
# Maps each candidate model to its prediction column.
MODEL_COLUMNS = {
    BASELINE_MODEL: "seasonal_naive",
    "Gradient Boosting": "gradient_boosting",
}


def unpivot_model_forecasts() -> Column:
    """Return a generator expression that unpivots the prediction columns into ``model`` and ``forecast``."""
    return explode_rows(
        *(
            {"model": F.lit(name), "forecast": F.col(column)}
            for name, column in MODEL_COLUMNS.items()
        )
    )


def require_min_history(daily: DataFrame) -> DataFrame:
    """Checkpoint the shop-level daily series, raising an error if it is too short for a holdout."""
    checkpointed = checkpoint(daily)
    if (num_days := checkpointed.count()) < MIN_BACKTEST_DAYS:
        raise InsufficientDataError(
            f"Forecasting needs {MIN_BACKTEST_DAYS} days of history, not {num_days}"
        )
    return checkpointed


def run_forecast(
    lines: DataFrame,
    output: str,
    keys: Sequence[str] = (),
    settings: TreeSettings = TreeSettings(),
) -> Tables:
    """Forecast daily revenue and orders for the whole shop, or for each group of ``keys``.

    Without keys, insufficient history raises an error. With keys, short series are reported in ``short_history``.
    """
    daily = daily_series(enforce_schema(lines, [*REQUIRED_COLUMNS, *keys]), keys)
    if not keys:
        return _evaluate_and_publish(
            require_min_history(daily), output, keys, STANDARD_FEATURES, settings
        )
    daily = checkpoint(with_history_days(daily, keys))
    is_short = F.col("history_days") < MIN_BACKTEST_DAYS
    skipped_tables = write_tables(
        {
            "short_history": daily.filter(is_short)
            .select(*keys, "history_days")
            .distinct()
        },
        output,
    )
    eligible_daily = daily.filter(~is_short).drop("history_days")
    return (
        _evaluate_and_publish(eligible_daily, output, keys, STANDARD_FEATURES, settings)
        | skipped_tables
    )


def run_extended_forecast(
    lines: DataFrame, output: str, settings: TreeSettings = TreeSettings()
) -> Tables:
    """Run the shop-level forecast with 23 modelled series, plus cyclic and volatility features."""
    daily = require_min_history(
        extended_daily_series(enforce_schema(lines, [*REQUIRED_COLUMNS, "country"]))
    )
    return _evaluate_and_publish(daily, output, (), EXTENDED_FEATURES, settings)


def _build_predictions(
    daily: DataFrame, keys: Sequence[str], features: FeatureSet, settings: TreeSettings
) -> DataFrame:
    """Return holdout and future predictions, with one column per model."""
    baseline = seasonal_naive_holdout(daily, keys).withColumn("phase", F.lit("holdout"))
    baseline = baseline.unionByName(
        seasonal_naive(daily, keys).withColumn("phase", F.lit("future")),
        allowMissingColumns=True,
    )
    boosting_forecast = fit_boosting(
        daily, keys, (HOLDOUT_DAYS, 0), features, settings
    ).forecast(daily)
    join_keys = [*keys, "target", "date"]
    joined = baseline.join(
        unpivot_targets(boosting_forecast, keys, "gradient_boosting"), join_keys
    )
    return joined.selectExpr(
        *join_keys, "phase", "actual", "forecast AS seasonal_naive", "gradient_boosting"
    )


def _evaluate_and_publish(
    daily: DataFrame,
    output: str,
    keys: Sequence[str],
    features: FeatureSet,
    settings: TreeSettings,
) -> Tables:
    predictions = checkpoint(_build_predictions(daily, keys, features, settings))
    forecasts = predictions.select(
        *keys, "target", "date", "phase", "actual", unpivot_model_forecasts()
    )
    series_keys = [*keys, "target"]

    metrics = evaluation.forecast_metrics(
        forecasts.filter("phase = 'holdout'"), [*series_keys, "model"]
    )
    best_models = checkpoint(evaluation.select_model(metrics, keys, BASELINE_MODEL))
    future = forecasts.filter("phase = 'future'").drop("phase", "actual")
    best_forecast = evaluation.selected_forecast(future, best_models)

    details = predictions.join(
        best_models.withColumnRenamed("model", "selected_model"), series_keys
    )
    history = unpivot_targets(recent_history(daily, keys), keys, "actual")
    reports = {
        "forecast": best_forecast,
        "forecast_metrics": metrics,
        "forecast_details": details.join(
            best_forecast.drop("model"), [*series_keys, "date"], "left"
        ),
        "daily_series": daily,
        "forecast_summary": evaluation.forecast_summary(best_forecast, keys),
        "forecast_preview": evaluation.forecast_preview(best_forecast, keys),
        "forecast_highlights": evaluation.forecast_highlights(best_forecast, keys),
        "forecast_comparison": evaluation.forecast_comparison(history, forecasts, keys),
    }
    return write_tables(reports, output)
