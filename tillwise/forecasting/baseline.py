"""Seasonal naive baseline that forecasts by repeating the last observed week."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.forecasting.evaluation import HOLDOUT_DAYS, HORIZON_DAYS
from tillwise.operators.daily import recent_history, unpivot_targets, with_days_to_end

SEASON_DAYS = 7


def seasonal_naive(
    daily_df: DataFrame,
    keys: Sequence[str] = (),
    horizon: int = HORIZON_DAYS,
    period: int = SEASON_DAYS,
) -> DataFrame:
    """Forecast each key, target and 1-based ``step`` by repeating the last ``period`` values (all, if fewer)."""
    last_season_df = unpivot_targets(recent_history(daily_df, keys, period), keys)
    patterns_df = last_season_df.groupBy(*keys, "target").agg(
        F.max("date").alias("last_date"),
        F.sort_array(F.collect_list(F.struct("date", "value")))["value"].alias(
            "pattern"
        ),
    )
    return patterns_df.selectExpr(
        "*", f"explode(sequence(1, {horizon})) AS step"
    ).selectExpr(
        *keys,
        "target",
        "step",
        "date_add(last_date, step) AS date",
        "greatest(pattern[(step - 1) % size(pattern)], 0D) AS forecast",
    )


def seasonal_naive_holdout(
    daily_df: DataFrame,
    keys: Sequence[str] = (),
    holdout: int = HOLDOUT_DAYS,
    period: int = SEASON_DAYS,
) -> DataFrame:
    """Return ``actual`` and ``forecast`` for the last ``holdout`` days, forecasting from the preceding season.

    A window partitioned by seasonal position matches each holdout day to its training day, which avoids
    a join. Series must be at least ``holdout + period`` days long.
    """
    recent_df = with_days_to_end(daily_df, keys).filter(
        F.col("days_to_end") < holdout + period
    )
    days_to_end = F.col("days_to_end")
    season_position_window = Window.partitionBy(*keys, "target", days_to_end % period)
    forecast_col = F.max(
        F.when(days_to_end >= holdout, F.greatest("actual", F.lit(0.0)))
    ).over(season_position_window)
    forecast_df = unpivot_targets(
        recent_df, [*keys, "days_to_end"], "actual"
    ).withColumn("forecast", forecast_col)
    return forecast_df.filter(days_to_end < holdout).drop("days_to_end")
