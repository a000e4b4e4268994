"""Command-line interface: ``python -m tillwise <job> --input <location> --output <folder>``."""

import argparse
import importlib
import inspect
import pkgutil
import tempfile
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwise import queries
from tillwise.forecasting.features import DAMPED_FEATURES, STANDARD_FEATURES
from tillwise.plans import (
    all_stages,
    etl,
    exploration,
    forecast,
    intake,
    product_forecast,
    segmentation,
)
from tillwise.plans.rolling_backtest import run_rolling_backtest
from tillwise.schema import LEDGER_COLUMNS
from tillwise.segmentation.entities import ENTITIES
from tillwise.session import is_local, session_builder
from tillwise.sources.tables import write_table
from tillwise.streaming.customers import CustomerRfm
from tillwise.streaming.exports import ExportIngestion
from tillwise.streaming.feeds import read_export_stream, read_line_stream
from tillwise.streaming.quality import FeedQuality
from tillwise.streaming.sales import (
    DailyMarketSales,
    DailySales,
    RevenueAlerts,
    SalesLines,
)
from tillwise.streaming.store import IncrementalTable

MAX_DISPLAY_ROWS = 100

Options = argparse.Namespace
Job = Callable[[SparkSession, Options], DataFrame]

_SELF_CONTAINED_TABLES = {
    "sales": SalesLines,
    "daily": DailySales,
    "markets": DailyMarketSales,
    "quality": FeedQuality,
}


def _load_clean_lines(
    spark: SparkSession, options: Options, columns: Sequence[str] = LEDGER_COLUMNS
) -> DataFrame:
    return intake.load_timestamped_lines(spark, options.input, options.format, columns)


def _etl(spark: SparkSession, options: Options) -> DataFrame:
    """Audit and clean raw CSV exports, then write and validate the cleaned files."""
    return etl.run_etl(spark, options.input, options.output)["cleaning_funnel"]


def _explore(spark: SparkSession, options: Options) -> DataFrame:
    """Write exploratory analysis reports for cleaned invoice lines."""
    run = (
        exploration.run_exploration
        if options.brief
        else exploration.run_long_exploration
    )
    return exploration.collect_headline_metrics(
        run(_load_clean_lines(spark, options), options.output)
    )


def _segment(spark: SparkSession, options: Options) -> DataFrame:
    """Segment customers, products and countries from cleaned invoice lines."""
    k_values = options.customer_k, options.product_k, options.country_k
    return segmentation.run_segmentation(
        _load_clean_lines(spark, options), options.output, *k_values
    )["segment_profiles"]


def _forecast(spark: SparkSession, options: Options) -> DataFrame:
    """Compare a seasonal naive baseline with gradient boosting and forecast 30 days with the better model."""
    keys = [options.by] if options.by else []
    if options.extended:
        lines_df = _load_clean_lines(
            spark, options, [*forecast.REQUIRED_COLUMNS, "country"]
        )
        return forecast.run_extended_forecast(lines_df, options.output)[
            "forecast_summary"
        ]
    lines_df = _load_clean_lines(spark, options, [*forecast.REQUIRED_COLUMNS, *keys])
    return forecast.run_forecast(lines_df, options.output, keys)["forecast_summary"]


def _forecast_products(spark: SparkSession, options: Options) -> DataFrame:
    """Forecast all seven daily series for each product."""
    lines_df = _load_clean_lines(spark, options, forecast.REQUIRED_COLUMNS)
    features = DAMPED_FEATURES if options.damped else STANDARD_FEATURES
    return product_forecast.forecast_products(
        lines_df, options.output, features=features
    )["product_forecast"]


def _rolling_backtest(spark: SparkSession, options: Options) -> DataFrame:
    """Refit both models before each 30-day backtest window and count wins per model."""
    lines_df = _load_clean_lines(spark, options, forecast.REQUIRED_COLUMNS)
    return run_rolling_backtest(lines_df, options.output)["backtest_wins"]


def _backtest(spark: SparkSession, options: Options) -> DataFrame:
    """Evaluate the seasonal naive baseline on the last 30 days of each product."""
    lines_df = _load_clean_lines(spark, options, forecast.REQUIRED_COLUMNS)
    return product_forecast.backtest_baseline(lines_df, options.output)[
        "baseline_backtest"
    ]


def _all(spark: SparkSession, options: Options) -> DataFrame:
    """Run cleaning, exploration, segmentation and forecasting in order, resuming an interrupted run."""
    return all_stages.run_all_stages(
        spark, options.input, options.output, resume=not options.from_start
    )


def _load(spark: SparkSession, options: Options) -> DataFrame:
    """Load a directory tree of CSV files into a typed table, quarantining malformed records."""
    load = intake.load_exports if options.kind == "exports" else intake.load_clean_files
    return (
        load(spark, options.input, options.output)["file_report"]
        .groupBy("status")
        .sum()
    )


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public ``(spark, data_dir)`` functions in the ``tillwise.queries`` modules, keyed by name."""
    modules = pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
        if function.__module__ == module.name
    }


def _query(spark: SparkSession, options: Options) -> DataFrame:
    """Run a predefined query on a directory of source tables and write the result."""
    return write_table(
        discover_queries()[options.name](spark, options.input),
        options.output,
        options.name,
    )


def _open_incremental_table(spark: SparkSession, options: Options) -> IncrementalTable:
    if options.table in _SELF_CONTAINED_TABLES:
        return _SELF_CONTAINED_TABLES[options.table](spark, options.output)
    if options.ledger is None:
        raise ValueError(f"The {options.table} table needs --ledger")
    ledger_df = intake.load_for_analysis(spark, options.ledger, "parquet")
    if options.table == "alerts":
        return RevenueAlerts(spark, options.output, ledger_df)
    rfm_table = CustomerRfm(spark, options.output)
    rfm_table.start_from(ledger_df)
    return rfm_table


def _follow(spark: SparkSession, options: Options) -> DataFrame:
    """Incrementally update a table from a stream of Parquet files of raw invoice lines."""
    table = _open_incremental_table(spark, options)
    table.follow(
        read_line_stream(spark, options.input), options.every
    ).awaitTermination()
    return table.current()


def _follow_exports(spark: SparkSession, options: Options) -> DataFrame:
    """Ingest raw CSV exports as they arrive, processing each file exactly once."""
    table = ExportIngestion(spark, options.output, options.input)
    table.follow(
        read_export_stream(spark, options.input), options.every
    ).awaitTermination()
    return table.file_totals()


def _deliveries(spark: SparkSession, options: Options) -> DataFrame:
    """Update a table from each unprocessed subdirectory of raw invoice lines."""
    table = _open_incremental_table(spark, options)
    table.apply_deliveries(options.input)
    return table.current()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillwise", description="Retail analytics jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(name: str, job: Job) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.add_argument("--input", required=True, help="file or folder to read")
        command.add_argument(
            "--output", required=True, help="folder that receives the tables"
        )
        command.set_defaults(job=job)
        return command

    add_command("etl", _etl)
    explore_cmd = add_command("explore", _explore)
    segment_cmd = add_command("segment", _segment)
    forecast_cmd = add_command("forecast", _forecast)
    product_forecast_cmd = add_command("forecast-products", _forecast_products)
    product_forecast_cmd.add_argument(
        "--damped",
        action="store_true",
        help="keep the later weeks of slow sellers down",
    )
    backtest_cmds = add_command("backtest", _backtest), add_command(
        "rolling-backtest", _rolling_backtest
    )
    for command in (
        explore_cmd,
        segment_cmd,
        forecast_cmd,
        product_forecast_cmd,
        *backtest_cmds,
    ):
        command.add_argument(
            "--format", choices=["csv", "parquet"], default="csv", help="of the input"
        )
    explore_cmd.add_argument(
        "--brief", action="store_true", help="write only the main reports"
    )
    for entity in ENTITIES:
        segment_cmd.add_argument(
            f"--{entity.name}-k",
            type=int,
            default=entity.k,
            help="clusters (default: %(default)s)",
        )
    scope_group = forecast_cmd.add_mutually_exclusive_group()
    scope_group.add_argument(
        "--by",
        choices=["country", "stock_code"],
        help="forecast each value of this column",
    )
    scope_group.add_argument(
        "--extended", action="store_true", help="model 23 daily series instead of 7"
    )
    add_command("all", _all).add_argument(
        "--from-start", action="store_true", help="also redo finished stages"
    )
    add_command("query", _query).add_argument(
        "name", choices=sorted(discover_queries()), metavar="name", help="%(choices)s"
    )
    add_command("load", _load).add_argument("kind", choices=["exports", "clean-files"])

    follow_cmd = add_command("follow", _follow)
    follow_exports_cmd = add_command("follow-exports", _follow_exports)
    for command in (follow_cmd, follow_exports_cmd):
        command.add_argument(
            "--every", help="keep running at this interval, such as '5 minutes'"
        )
    for command in (follow_cmd, add_command("deliveries", _deliveries)):
        command.add_argument(
            "table", choices=[*_SELF_CONTAINED_TABLES, "alerts", "customers"]
        )
        command.add_argument(
            "--ledger",
            help="Parquet lines of the closed years, for alerts and customers",
        )
    return parser


def _create_spark_session() -> SparkSession:
    """Get or create a SparkSession, using a temporary checkpoint directory in local mode if none is set."""
    spark = session_builder().getOrCreate()
    if is_local(spark) and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillwise-"))
    return spark


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print its main report."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.job(_create_spark_session(), options).show(
            MAX_DISPLAY_ROWS, truncate=False
        )
    except (FileNotFoundError, FileExistsError, ValueError) as exc:
        parser.exit(1, f"tillwise: {exc}\n")
