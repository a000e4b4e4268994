import math
import tracemalloc
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tests.builders import ledger, line, collect_sorted_rows, generate_sales_lines
from tests.comparison import run_sql
from tillwise.forecasting import evaluation
from tillwise.forecasting.baseline import seasonal_naive
from tillwise.operators.daily import (
    PRODUCT_KEYS,
    SERIES_COLUMNS,
    TARGET_COLUMNS,
    daily_series,
    unpivot_targets,
    with_avg_order_value,
)
from tillwise.operators.frames import create_literal_table
from tillwise.plans import forecast
from tillwise.queries import shared_sql
from tillwise.sources.storage import checkpoint


def make_series_df(spark, values):
    rows = [
        (date(2024, 1, 1) + timedelta(day), *[float(value)] * 7)
        for day, value in enumerate(values)
    ]
    return create_literal_table(
        spark,
        rows,
        ", ".join(["date date", *(f"{name} double" for name in SERIES_COLUMNS)]),
    )


def compute_expected_series(data_dir: str, key: str = "'shop'") -> pd.DataFrame:
    return run_sql(
        f"WITH {shared_sql.daily(key)} SELECT * FROM daily ORDER BY k, date", data_dir
    ).to_pandas()


def rmse(errors) -> float:
    return math.sqrt(np.mean(np.square(errors)))


@pytest.mark.parametrize(
    ("history", "expected"),
    [(range(1, 11), [4, 5, 6, 7, 8, 9, 10, 4, 5]), ([-1, 2], [0, 2, 0])],
)
def test_seasonal_naive_repeats_last_week(spark, history, expected):
    predicted = seasonal_naive(
        make_series_df(spark, history), horizon=len(expected)
    ).where("target = 'daily_revenue'")
    assert collect_sorted_rows(predicted, "step", "forecast") == list(
        enumerate(expected, start=1)
    )


def test_forecast_error_metrics(spark):
    pairs_by_key = {
        "sold": [(10, 12), (0, 1), (20, 17)],
        "unsold and right": [(0, 0)],
        "unsold and wrong": [(0, 0), (0, 1)],
    }
    rows = [(key, *pair) for key, pairs in pairs_by_key.items() for pair in pairs]
    metrics = evaluation.forecast_metrics(
        create_literal_table(spark, rows, "k string, actual double, forecast double"),
        ["k"],
    )
    assert [row[1:] for row in collect_sorted_rows(metrics)] == [
        pytest.approx((3, 2, math.sqrt(14 / 3), 20)),
        (1, 0, 0, 0),
        pytest.approx((2, 0.5, math.sqrt(0.5), math.inf)),
    ]


def test_model_selection_uses_rounded_errors_and_prefers_baseline_on_ties(spark):
    challenger_errors = {
        "by rmse": (0.99, 9.0),
        "by mae": (1.004, 0.98),
        "tie": (0.996, 0.996),
    }
    rows = [
        row
        for target, errors in challenger_errors.items()
        for row in [(target, "a", *errors), (target, "base", 1.0, 1.0)]
    ]
    metrics = create_literal_table(
        spark, rows, "target string, model string, rmse double, mae double"
    )
    assert dict(collect_sorted_rows(evaluation.select_model(metrics, (), "base"))) == {
        "by rmse": "a",
        "by mae": "a",
        "tie": "base",
    }


@pytest.fixture(scope="module")
def daily(spark):
    new_product_lines = [
        line(70 - days, stock_code=f"{days} DAYS") for days in (1, 28, 29)
    ]
    return checkpoint(
        daily_series(
            ledger(spark, generate_sales_lines(70) + new_product_lines), PRODUCT_KEYS
        )
    )


def assert_forecast_invariants(details: pd.DataFrame, daily: pd.DataFrame) -> None:
    """Validate the forecast output against the actual daily series. Both inputs hold the series key in ``k``."""
    assert set(details.k) == set(daily[daily.history_days > 58].k)
    assert (
        np.isfinite(details.gradient_boosting).all()
        and (details.gradient_boosting >= 0).all()
    )
    for target in TARGET_COLUMNS:
        errors = {"seasonal_naive": [], "gradient_boosting": [], "mean": []}
        for key, rows in (
            details[details.target == target].sort_values("date").groupby("k")
        ):
            values, holdout, future = (
                daily[daily.k == key][target].to_numpy(),
                rows[:30],
                rows[30:],
            )
            assert list(rows.phase) == ["holdout"] * 30 + ["future"] * 30
            assert list(rows.date) == [
                daily.date.max() + timedelta(step) for step in range(-29, 31)
            ]
            np.testing.assert_allclose(rows.actual, [*values[-30:], *[np.nan] * 30])
            np.testing.assert_allclose(
                holdout.seasonal_naive, np.tile(values[-37:-30], 5)[:30]
            )
            np.testing.assert_allclose(
                future.seasonal_naive, np.tile(values[-7:], 5)[:30]
            )

            residuals = {
                name: holdout[column] - holdout.actual
                for name, column in forecast.MODEL_COLUMNS.items()
            }
            best_model = min(
                residuals,
                key=lambda name: (
                    round(rmse(residuals[name]), 2),
                    round(residuals[name].abs().mean(), 2),
                ),
            )
            assert set(rows.selected_model) == {best_model}
            assert holdout.forecast.isna().all()
            np.testing.assert_allclose(
                future.forecast,
                future[forecast.MODEL_COLUMNS[best_model]],
                atol=0.005001,
            )
            for name, column in forecast.MODEL_COLUMNS.items():
                errors[column].extend(residuals[name])
            errors["mean"].extend(values[:-30].mean() - holdout.actual)
        assert rmse(errors["gradient_boosting"]) <= 1.5 * max(
            rmse(errors["seasonal_naive"]), rmse(errors["mean"])
        )


def test_rejects_invalid_input(spark, tmp_path):
    lines = ledger(spark, [line()])
    with pytest.raises(ValueError, match="no rows"):
        forecast.run_forecast(lines.limit(0), str(tmp_path))
    with pytest.raises(ValueError, match="columns: invoice, price"):
        forecast.run_forecast(lines.drop("price", "invoice"), str(tmp_path))
    string_columns = {
        "invoice_ts": F.lit("2024-02-30"),
        "price": F.lit("2.5"),
        "revenue": F.lit("ten"),
    }
    with pytest.raises(ValueError, match="unreadable values in: invoice_ts, revenue"):
        forecast.run_forecast(lines.withColumns(string_columns), str(tmp_path))
