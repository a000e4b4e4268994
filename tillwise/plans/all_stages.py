"""Resumable pipeline that runs cleaning, exploration, segmentation and forecasting in order."""

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.numeric import coalesce_zero, stable_sum
from tillwise.operators.daily import daily_series
from tillwise.operators.frames import create_literal_table
from tillwise.plans.etl import CLEAN_LINES_TABLE, run_etl
from tillwise.plans.exploration import run_exploration
from tillwise.plans.forecast import run_forecast
from tillwise.plans.segmentation import run_segmentation
from tillwise.schema import InsufficientDataError
from tillwise.sources.clean_files import read_clean_csv
from tillwise.sources.storage import Location, cached
from tillwise.sources.tables import write_tables

log = logging.getLogger(__name__)


class Stage(NamedTuple):
    """A pipeline stage. ``outputs`` maps each main table to its revenue column, or None if it has none."""

    name: str
    outputs: dict[str, str | None]
    analyse: Callable[[DataFrame, str], object] | None = None


def _run_forecast_or_write_empty(lines: DataFrame, output: str) -> None:
    try:
        run_forecast(lines, output)
    except InsufficientDataError as error:
        log.warning("%s; the forecast is empty", error)
        empty_forecast = create_literal_table(
            lines.sparkSession,
            [],
            "target string, date date, model string, forecast double",
        )
        write_tables(
            {"daily_series": daily_series(lines), "forecast": empty_forecast}, output
        )


CLEANING_STAGE = Stage("cleaning", {CLEAN_LINES_TABLE: "revenue"})
ANALYSES = (
    Stage(
        "exploration",
        {"monthly_revenue": "revenue", "customer_rfm": "monetary"},
        run_exploration,
    ),
    Stage(
        "segmentation",
        {
            "customer_segments": "monetary",
            "product_segments": "monetary",
            "country_segments": "revenue",
        },
        run_segmentation,
    ),
    Stage(
        "forecasting",
        {"daily_series": "daily_revenue", "forecast": None},
        _run_forecast_or_write_empty,
    ),
)


def _completion_marker(spark: SparkSession, output: str, stage: Stage) -> Location:
    return Location(spark, f"{output}/_finished/{stage.name}")


def get_pending_stages(spark: SparkSession, output: str) -> list[Stage]:
    """Return the first incomplete stage and all downstream stages.

    A stage is complete if its tables were committed after the previous stage's completion marker and
    before its own. This prevents partially written or stale tables from being treated as complete.
    """
    stages, previous_marker_time = [CLEANING_STAGE, *ANALYSES], 0
    while stages:
        marker_time = _completion_marker(spark, output, stages[0]).modified_at()
        commit_times = [
            Location(spark, f"{output}/{name}/_SUCCESS").modified_at()
            for name in stages[0].outputs
        ]
        if (
            None in (marker_time, *commit_times)
            or not previous_marker_time
            <= min(commit_times)
            <= max(commit_times)
            <= marker_time
        ):
            break
        stages, previous_marker_time = stages[1:], marker_time
    return stages


def run_all_stages(
    spark: SparkSession, source: str, output: str, resume: bool = True
) -> DataFrame:
    """Run the pending stages, or all stages if ``resume`` is false, and return the control totals."""
    stages = (
        get_pending_stages(spark, output) if resume else [CLEANING_STAGE, *ANALYSES]
    )
    if CLEANING_STAGE in stages:
        run_etl(spark, source, output)
        _completion_marker(spark, output, CLEANING_STAGE).touch()
    clean_lines = read_clean_csv(spark, f"{output}/{CLEAN_LINES_TABLE}")
    with cached(clean_lines.filter("invoice_ts IS NOT NULL")) as lines:
        for stage in ANALYSES:
            if stage in stages:
                stage.analyse(lines, output)
                _completion_marker(spark, output, stage).touch()
    return compute_control_totals(spark, output)


def compute_control_totals(spark: SparkSession, output: str) -> DataFrame:
    """Return the row count and total revenue of each main output table, for reconciliation across stages."""

    def compute_table_totals(
        name: str, df: DataFrame, revenue_col: str | None
    ) -> DataFrame:
        total_revenue = (
            coalesce_zero(stable_sum(revenue_col))
            if revenue_col
            else F.lit(None).cast("double")
        )
        return df.agg(
            F.lit(name).alias("output_name"),
            F.count("*").alias("row_count"),
            total_revenue.alias("revenue"),
        )

    report = compute_table_totals(
        CLEAN_LINES_TABLE,
        read_clean_csv(spark, f"{output}/{CLEAN_LINES_TABLE}"),
        "revenue",
    )
    for stage in ANALYSES:
        for name, revenue_col in stage.outputs.items():
            report = report.union(
                compute_table_totals(
                    name, spark.read.parquet(f"{output}/{name}"), revenue_col
                )
            )
    return report
