import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_table, run_sql
from tillwise.plans import exploration
from tillwise.queries import customers, sales, statistics
from tillwise.queries.exploration import KEY_INSIGHTS_SQL
from tillwise.sources.tables import ledger_lines

STATEMENTS = {
    "overview": statistics.DATASET_OVERVIEW_SQL,
    "value_histograms": statistics.VALUE_HISTOGRAMS_SQL,
    "category_counts": statistics.CATEGORY_COUNTS_SQL,
    "correlation_matrix": statistics.CORRELATION_MATRIX_SQL,
    "anomalies": statistics.REVENUE_ANOMALIES_SQL,
    "top_anomalies": statistics.TOP_ANOMALIES_SQL,
    "monthly_revenue": sales.MONTHLY_REVENUE_TREND_SQL,
    "peak_periods": sales.PEAK_PERIODS_SQL,
    "top_products": sales.TOP_PRODUCTS_SQL,
    "price_bands": sales.PRICE_BANDS_SQL,
    "country_revenue": sales.COUNTRY_REVENUE_SQL,
    "market_share": sales.MARKET_SHARE_SQL,
    "customer_rfm": customers.CUSTOMER_RFM_SQL,
    "rfm_histograms": customers.RFM_HISTOGRAMS_SQL,
    "top_customers": customers.TOP_CUSTOMERS_SQL,
    "order_frequency_stats": customers.ORDER_FREQUENCY_STATS_SQL,
    "frequency_segments": customers.FREQUENCY_SEGMENTS_SQL,
    "key_insights": KEY_INSIGHTS_SQL,
}


@pytest.fixture(scope="module")
def reports(spark, tables, tmp_path_factory):
    return exploration.run_long_exploration(
        ledger_lines(spark, tables), str(tmp_path_factory.mktemp("reports"))
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_report_from_preaggregated_data_matches_reference_sql(reports, tables, name):
    assert_same_table(reports[name].toArrow(), run_sql(STATEMENTS[name], tables))


def test_extended_metrics_match_reports(reports):
    rows = exploration.collect_extended_metrics(reports).collect()
    metrics = {(row.section, row.item): (row.label, row.value) for row in rows}
    assert (
        len(metrics)
        == len(rows)
        == 150 + 25 + 4 + 20 + 20 + reports["country_revenue"].count() + 6 + 16
    )
    insights = reports["key_insights"].first()
    best_seller = reports["top_products"].sort(F.desc("units")).first()
    assert metrics["key_insights", "peak_month"] == (
        insights.peak_month.isoformat(),
        None,
    )
    assert metrics["key_insights", "peak_hour"] == (None, insights.peak_hour)
    assert metrics["top_products", "units:1"] == (
        best_seller.description,
        best_seller.units,
    )
    assert metrics["correlation_matrix", "quantity:revenue"] == (
        None,
        pytest.approx(insights.quantity_revenue_r),
    )
    assert (
        sum(metrics["value_histograms", f"price:{n}"][1] for n in range(50))
        == reports["overview"].first().lines
    )


def test_input_scan_count_is_bounded(spark, small_tables, tmp_path):
    source_df = ledger_lines(spark, small_tables)
    scan_count = spark.sparkContext.accumulator(0)

    def count_scans(batches):
        scan_count.add(1)
        yield from batches

    lines = source_df.mapInArrow(count_scans, source_df.schema)
    exploration.collect_headline_metrics(
        exploration.run_exploration(lines, str(tmp_path))
    ).collect()
    assert scan_count.value == 5
    exploration.key_insights(lines).collect()
    assert scan_count.value == 5 + 4
