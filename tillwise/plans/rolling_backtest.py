"""Rolling-origin backtest for model selection: both models are refitted before each test window."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.forecasting import evaluation
from tillwise.forecasting.baseline import SEASON_DAYS
from tillwise.forecasting.boosting import fit_boosting
from tillwise.forecasting.evaluation import HOLDOUT_DAYS
from tillwise.forecasting.features import WARM_UP_DAYS
from tillwise.forecasting.trees import TreeSettings
from tillwise.operators.daily import daily_series, unpivot_targets, with_days_to_end
from tillwise.plans.forecast import (
    BASELINE_MODEL,
    MODEL_COLUMNS,
    REQUIRED_COLUMNS,
    unpivot_model_forecasts,
    require_min_history,
)
from tillwise.schema import enforce_schema
from tillwise.sources.storage import checkpoint
from tillwise.sources.tables import Tables, write_tables


def _predict_folds(daily: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return actuals and both models' predictions per fold, target and date, training only on earlier days."""
    num_days = daily.count()
    models = fit_boosting(
        daily,
        held_back=range(HOLDOUT_DAYS, num_days - WARM_UP_DAYS, HOLDOUT_DAYS),
        settings=settings,
    )
    boosting_forecast = unpivot_targets(
        models.forecast(daily, HOLDOUT_DAYS), ["held_back"], "gradient_boosting"
    )
    actuals = unpivot_targets(with_days_to_end(daily), ["days_to_end"], "actual")
    lag_weeks_expr = f"int((held_back - 1 - days_to_end) div {SEASON_DAYS}) + 1"
    baseline_lookup = actuals.selectExpr(
        "target", "date AS repeated_date", "greatest(actual, 0D) AS seasonal_naive"
    )
    return (
        boosting_forecast.join(actuals, ["target", "date"])
        .withColumn(
            "repeated_date",
            F.expr(f"date_sub(date, ({lag_weeks_expr}) * {SEASON_DAYS})"),
        )
        .join(baseline_lookup, ["target", "repeated_date"])
        .selectExpr(
            *(
                "target",
                "date",
                f"int(held_back div {HOLDOUT_DAYS}) AS fold",
                f"{num_days}L - held_back AS train_days",
            ),
            *("actual", *MODEL_COLUMNS.values()),
        )
    )


def run_rolling_backtest(
    lines: DataFrame, output: str, settings: TreeSettings = TreeSettings()
) -> Tables:
    """Backtest the shop-level series in 30-day folds (fold 1 is the most recent) and count each model's wins.

    Every fold needs at least one training day before it. All folds are fitted in parallel in a single stage.
    """
    daily = require_min_history(daily_series(enforce_schema(lines, REQUIRED_COLUMNS)))
    predictions = checkpoint(_predict_folds(daily, settings))
    fold_keys = ["fold", "target"]
    metrics = evaluation.forecast_metrics(
        predictions.select(*fold_keys, "actual", unpivot_model_forecasts()),
        [*fold_keys, "model"],
    )
    best_models = checkpoint(
        evaluation.select_model(metrics, ["fold"], BASELINE_MODEL).withColumnRenamed(
            "model", "winner"
        )
    )
    folds_won = F.expr("count_if(model = winner) AS folds_won")
    win_counts = (
        metrics.join(best_models, fold_keys).groupBy("target", "model").agg(folds_won)
    )
    details = predictions.join(best_models, fold_keys).select(
        *predictions.columns, "winner"
    )
    return write_tables(
        {
            "backtest_details": details,
            "backtest_metrics": metrics,
            "backtest_wins": win_counts,
        },
        output,
    )
