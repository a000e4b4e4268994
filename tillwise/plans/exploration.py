"""Exploratory analysis jobs that build report tables and headline metrics from clean lines."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.calendar import month_label
from tillwise.functions.numeric import coalesce_zero, pearson, stable_sum
from tillwise.operators import customers, markets, outliers, periods, products
from tillwise.operators.cleaning import add_time_parts
from tillwise.operators.frames import (
    alias_columns,
    scalar_aggregate,
    explode_rows,
    scalar_struct,
)
from tillwise.operators.overview import category_counts, dataset_overview
from tillwise.operators.quality import missing_report
from tillwise.operators.rfm import RFM_COLUMNS, customer_rfm
from tillwise.operators.statistics import (
    LINE_MEASURES,
    Distributions,
    correlation_matrix,
)
from tillwise.session import run_concurrently
from tillwise.sources.storage import checkpoint
from tillwise.sources.tables import Tables, run_in_parallel, write_table, write_tables

CORRELATION_COLUMNS = (*LINE_MEASURES, "month", "hour")
RFM_BINS = 40


@dataclass(frozen=True)
class Digest:
    """Three checkpointed pre-aggregations of the lines, so most reports avoid rescanning the input.

    ``orders`` and ``articles`` reuse the line column names, but each row is an aggregate whose
    ``lines`` column holds the number of source lines.
    """

    orders: DataFrame
    articles: DataFrame
    amounts: Distributions

    @classmethod
    def of(cls, lines: DataFrame, measures: Sequence[str] = LINE_MEASURES) -> "Digest":
        aggregations = F.count("*").alias("lines"), stable_sum("revenue").alias(
            "revenue"
        )
        order_totals = lines.groupBy(
            "customer_id", "invoice", "country", "invoice_ts", F.isnull("revenue")
        ).agg(*aggregations)
        product_totals = lines.groupBy("stock_code", "description", "price").agg(
            *aggregations, F.sum("quantity").alias("quantity")
        )
        jobs = (
            lambda: checkpoint(order_totals),
            lambda: checkpoint(product_totals),
            lambda: Distributions(lines, measures),
        )
        return cls(*run_concurrently(lines.sparkSession, *jobs))


def run_exploration(lines: DataFrame, output: str) -> Tables:
    """Write the main reports, scanning ``lines`` five times."""
    return _write_main_reports(lines, Digest.of(lines), output)


def run_long_exploration(lines: DataFrame, output: str) -> Tables:
    """Write the main reports plus the distribution, customer, market, correlation and key insight reports."""
    digest = Digest.of(lines)
    main_reports = _write_main_reports(lines, digest, output)
    rfm = main_reports["customer_rfm"]
    country_revenue = write_table(
        markets.country_revenue(digest.orders, weight="lines"),
        output,
        "country_revenue",
    )
    extended_reports = {
        "key_insights": _build_key_insights(
            lines, digest, rfm, main_reports["pareto_curve"]
        ),
        "value_histograms": value_histograms(digest.amounts),
        "box_stats": digest.amounts.box_stats(),
        "category_counts": category_counts(digest.orders, weight="lines"),
        "correlation_matrix": line_correlations(lines),
        "top_anomalies": outliers.top_lines_by_revenue(main_reports["anomalies"]),
        "top_customers": customers.top_customers(rfm),
        "order_frequency_stats": customers.order_frequency_stats(rfm),
        "frequency_segments": customers.frequency_segments(rfm),
        "rfm_histograms": rfm_histograms(rfm),
        "market_share": markets.market_share(country_revenue),
    }
    return (
        main_reports
        | {"country_revenue": country_revenue}
        | write_tables(extended_reports, output)
    )


def _write_main_reports(lines: DataFrame, digest: Digest, output: str) -> Tables:
    def write_sales_reports() -> Tables:
        overview_input = digest.orders.unionByName(
            digest.articles.select("stock_code"), allowMissingColumns=True
        )
        reports = {
            "descriptive_stats": digest.amounts.descriptive_stats(),
            "overview": dataset_overview(overview_input, weight="lines"),
            "missing_values": missing_report(lines),
            "monthly_revenue": periods.monthly_trend(digest.orders),
            "top_products": products.best_sellers(digest.articles),
            "price_bands": products.price_bands(digest.articles, weight="lines"),
        }
        return write_tables(reports, output)

    def write_anomaly_reports() -> Tables:
        summary = write_table(
            digest.amounts.anomaly_summary(), output, "anomaly_summary"
        )
        anomalies = write_table(
            outliers.filter_anomalies(lines, summary), output, "anomalies"
        )
        return {"anomaly_summary": summary, "anomalies": anomalies}

    def write_period_reports() -> Tables:
        totals = checkpoint(periods.period_totals(digest.orders))
        reports = {
            "revenue_by_day_and_hour": periods.revenue_by_day_and_hour(totals),
            "peak_periods": periods.peak_periods(totals),
        }
        return write_tables(reports, output)

    def write_customer_reports() -> Tables:
        rfm = write_table(customer_rfm(digest.orders), output, "customer_rfm")
        return {"customer_rfm": rfm} | run_in_parallel(
            lines.sparkSession,
            lambda: write_tables({"rfm_summary": rfm_summary(rfm)}, output),
            lambda: write_tables({"pareto_curve": customers.pareto_curve(rfm)}, output),
        )

    return run_in_parallel(
        lines.sparkSession,
        write_customer_reports,
        write_anomaly_reports,
        write_period_reports,
        write_sales_reports,
    )


def rfm_summary(rfm: DataFrame) -> DataFrame:
    return (
        Distributions(rfm, RFM_COLUMNS)
        .describe()
        .withColumnRenamed("column_name", "feature")
    )


def rfm_histograms(rfm: DataFrame) -> DataFrame:
    return (
        Distributions(rfm, RFM_COLUMNS)
        .histograms(RFM_BINS)
        .withColumnRenamed("rows", "customers")
    )


def value_histograms(distributions: Distributions) -> DataFrame:
    return distributions.histograms().withColumnRenamed("rows", "lines")


def line_correlations(lines: DataFrame) -> DataFrame:
    return correlation_matrix(
        add_time_parts(lines, ["month", "hour"]), CORRELATION_COLUMNS
    )


def collect_headline_metrics(reports: Tables) -> DataFrame:
    """Return the headline metrics of the written reports in long format: ``section``, ``item``, ``value``."""

    def unpivot_section(name: str, metrics_df: DataFrame) -> DataFrame:
        value_cols = alias_columns(
            **{item: F.col(item).cast("double") for item in metrics_df.columns}
        )
        return metrics_df.unpivot(
            [F.lit(name).alias("section")], value_cols, "item", "value"
        )

    count_cols = "lines", "invoices", "customers", "stock_codes", "countries"
    sections = [
        unpivot_section(
            "overview",
            reports["overview"].selectExpr(*count_cols, "total_revenue AS revenue"),
        ),
        reports["monthly_revenue"].select(
            F.lit("month"), month_label("month_start"), "revenue"
        ),
        reports["revenue_by_day_and_hour"]
        .select("period", "label", "revenue")
        .dropna(),
        reports["top_products"]
        .filter("ranking = 'revenue'")
        .select(F.lit("top_product"), "description", "revenue"),
        unpivot_section(
            "rfm_mean",
            reports["customer_rfm"].agg(
                *(F.avg(name).alias(name) for name in RFM_COLUMNS)
            ),
        ),
        unpivot_section("pareto", customers.pareto_point(reports["pareto_curve"])),
        unpivot_section(
            "anomaly",
            reports["anomaly_summary"].selectExpr("threshold", "anomalies AS lines"),
        ),
    ]
    return reduce(DataFrame.union, sections)


def collect_extended_metrics(reports: Tables) -> DataFrame:
    """Return metrics from ``run_long_exploration`` in long format: ``section``, ``item``, ``label``, ``value``."""
    insight_rows = [
        {"item": F.lit(name), "label": F.lit(None), "value": F.lit(None)}
        | (
            {"label": F.col(name).cast("string")}
            if dtype in ("string", "date")
            else {"value": F.col(name)}
        )
        for name, dtype in reports["key_insights"].dtypes
    ]
    reports = reports | {
        "key_insights": reports["key_insights"].select(explode_rows(*insight_rows))
    }
    projections = {
        "value_histograms": ("column_name, bin", "NULL", "lines"),
        "correlation_matrix": ("column_a, column_b", "NULL", "r"),
        "frequency_segments": ("segment", "NULL", "customers"),
        "top_products": (
            "ranking, position",
            "description",
            "if(ranking = 'units', units, revenue)",
        ),
        "top_customers": ("position", "customer_id", "revenue"),
        "country_revenue": ("position", "country", "revenue"),
        "market_share": ("position", "market", "revenue"),
        "key_insights": ("item", "label", "value"),
    }
    sections = [
        reports[name].selectExpr(
            f"'{name}'",
            f"concat_ws(':', {item})",
            f"string({label})",
            f"double({value})",
        )
        for name, (item, label, value) in projections.items()
    ]
    return reduce(DataFrame.union, sections).toDF("section", "item", "label", "value")


def key_insights(lines: DataFrame) -> DataFrame:
    """Return one row of key product, customer, time, market and statistical metrics, scanning ``lines`` four times."""
    digest = Digest.of(lines, ["revenue"])
    rfm = checkpoint(customer_rfm(digest.orders).drop("recency"))
    return _build_key_insights(lines, digest, rfm, customers.pareto_curve(rfm))


def _build_key_insights(
    lines: DataFrame, digest: Digest, rfm: DataFrame, pareto_curve: DataFrame
) -> DataFrame:
    peaks = periods.peak_periods(periods.period_totals(digest.orders))
    peak_labels = peaks.agg(
        F.map_from_entries(F.collect_list(F.struct("finding", "label")))
    ).scalar()
    market_stats = scalar_struct(
        markets.home_market_share(markets.country_revenue(digest.orders))
    )
    order_stats = scalar_struct(
        customers.order_frequency_stats(rfm).select("customers", "mean_orders")
    )
    anomaly_stats = scalar_struct(digest.amounts.anomaly_summary())
    totals = digest.articles.agg(
        F.count_distinct("stock_code").alias("products"),
        coalesce_zero(stable_sum("revenue")).alias("total_revenue"),
    )
    metrics = alias_columns(
        products=F.col("products"),
        customers=order_stats["customers"],
        countries=market_stats["countries"],
        total_revenue=F.col("total_revenue"),
        orders_per_customer=order_stats["mean_orders"],
        top_product=products.top_products(digest.articles, n=1)
        .select("description")
        .scalar(),
        peak_month=peak_labels["best_month"].cast("date"),
        peak_weekday=peak_labels["best_weekday"],
        peak_hour=peak_labels["best_hour"].cast("int"),
        top_foreign_market=market_stats["top_foreign_market"],
        top_20_share_pct=customers.top_customers(rfm, 20)
        .agg(F.max("joint_share_pct"))
        .scalar(),
        pareto_customer_pct=customers.pareto_point(pareto_curve).scalar(),
        home_share_pct=market_stats["home_share_pct"],
        anomaly_threshold=anomaly_stats["threshold"],
        anomalies=anomaly_stats["anomalies"],
        quantity_revenue_r=scalar_aggregate(lines, pearson("quantity", "revenue")),
    )
    return totals.select(*metrics)
