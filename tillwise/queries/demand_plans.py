"""Queries that evaluate the demand planners' stored forecasts against actuals from the ledger."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.forecasting.demand_plans import PlanReview
from tillwise.queries import shared_sql as sql
from tillwise.sources.storage import new_checkpoint_path
from tillwise.sources.tables import ledger_lines, read_table, write_table


def _load_plan_review(spark: SparkSession, data_dir: str) -> PlanReview:
    return PlanReview(
        read_table(spark, data_dir, "demand_plans"), ledger_lines(spark, data_dir)
    )


_PLAN_CTES = f"""
    plans AS (SELECT DISTINCT * FROM demand_plans WHERE forecast IS NOT NULL),
    future AS (
        SELECT * REPLACE (round_even(forecast * 100, 0) / 100 AS forecast)
        FROM plans WHERE plan_date > {sql.LAST_DATE}),
    actuals AS (
        SELECT {sql.TRIMMED_STOCK_CODE} AS stock_code, invoice_ts::DATE AS plan_date,
            unnest(['daily_revenue', 'daily_order_volume']) AS target_name,
            unnest([fsum(revenue), count(DISTINCT invoice)]) AS sold
        FROM ledger_lines GROUP BY 1, 2),
    metrics AS (
        SELECT stock_code, target_name, model_name, count(*) AS days, {sql.ERROR_METRICS}
        FROM (SELECT *, coalesce(sold, 0) AS actual
            FROM plans LEFT JOIN actuals USING (stock_code, plan_date, target_name))
        WHERE plan_date <= {sql.LAST_DATE} GROUP BY 1, 2, 3)"""


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, RMSE and WAPE of the stored forecasts per product, target and model."""
    return _load_plan_review(spark, data_dir).metrics()


FORECAST_METRICS_SQL = f"WITH {_PLAN_CTES} SELECT * FROM metrics"


def select_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best model's future forecast per product and target, and write it for publication."""
    return write_table(
        _load_plan_review(spark, data_dir).selected(),
        new_checkpoint_path(spark, "plans"),
        "selected_forecast",
    )


SELECTED_FORECAST_SQL = f"""
    WITH {_PLAN_CTES},
    winners AS (
        SELECT * FROM metrics QUALIFY 1 = row_number() OVER (
            PARTITION BY stock_code, target_name
            ORDER BY round_even(rmse * 100, 0), round_even(mae * 100, 0), model_name != 'baseline', model_name))
    SELECT stock_code, target_name, plan_date, model_name, forecast
    FROM future JOIN winners USING (stock_code, target_name, model_name)"""


def forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total, daily mean and peak of each stored forecast over its future dates."""
    return _load_plan_review(spark, data_dir).summary()


FORECAST_SUMMARY_SQL = f"""
    WITH {_PLAN_CTES}
    SELECT stock_code, target_name, model_name, count(*) AS days, fsum(forecast) AS total_forecast,
        avg(forecast) AS average_daily_forecast, max(forecast) AS peak_day_forecast
    FROM future GROUP BY ALL"""


def forecast_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first seven future days of each stored forecast, rounded for publication."""
    return _load_plan_review(spark, data_dir).preview()


FORECAST_PREVIEW_SQL = f"""
    WITH {_PLAN_CTES}
    SELECT stock_code, target_name, plan_date, model_name, forecast FROM future
    QUALIFY row_number() OVER (PARTITION BY stock_code, target_name, model_name ORDER BY plan_date) <= 7"""


def forecast_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak date and zero-forecast dates in the first seven future days of each stored forecast."""
    return _load_plan_review(spark, data_dir).highlights()


FORECAST_HIGHLIGHTS_SQL = f"""
    SELECT stock_code, target_name, model_name, count(*) AS preview_days, max(plan_date) AS preview_end,
        first(plan_date ORDER BY forecast DESC, plan_date) AS peak_date, max(forecast) AS peak_forecast,
        coalesce(string_agg(plan_date::TEXT, ', ' ORDER BY plan_date) FILTER (forecast = 0), '') AS zero_dates
    FROM ({FORECAST_PREVIEW_SQL}) GROUP BY 1, 2, 3"""


def forecast_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the last 60 days of actuals with each model's holdout and future forecasts."""
    return _load_plan_review(spark, data_dir).comparison()


FORECAST_COMPARISON_SQL = f"""
    WITH {_PLAN_CTES}
    SELECT stock_code, target_name, if(plan_date > {sql.LAST_DATE}, 'future', 'holdout') AS phase, model_name,
        plan_date AS date, forecast AS value
    FROM plans
    UNION ALL
    SELECT stock_code, target_name, 'history', 'Actual', plan_date, coalesce(sold, 0)
    FROM (SELECT *, {sql.LAST_DATE} - unnest(range(60))::INT AS plan_date
        FROM (SELECT DISTINCT stock_code, target_name FROM plans))
    LEFT JOIN actuals USING (stock_code, target_name, plan_date)"""
