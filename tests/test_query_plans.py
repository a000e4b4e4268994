"""Tests for the physical plan properties that performance at scale depends on."""

import re

import pytest
from tillwise.operators.cleaning import sales_lines
from tillwise.operators.daily import PRODUCT_KEYS
from tillwise.queries import cleaning, customers, daily, sales
from tillwise.sources.storage import checkpoint
from tillwise.sources.tables import invoice_lines


def get_executed_plan(df) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_top_customers_prunes_unused_rfm_columns(spark, tables):
    read_schemas = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_executed_plan(customers.top_customers(spark, tables)),
    )
    assert set(read_schemas) == {"customer_id:bigint,revenue:double"}


def test_both_product_rankings_share_one_scan(spark, tables):
    rankings = sales.top_products(spark, tables)
    rankings.collect()
    assert get_executed_plan(rankings).count("FileScan") == 1


def test_sales_lines_filters_and_partially_aggregates_before_single_shuffle(
    spark, large_tables, setting
):
    setting("spark.sql.maxMetadataStringLength", 1000)
    plan = get_executed_plan(sales_lines(invoice_lines(spark, large_tables)))
    nodes = re.findall(r"HashAggregate|Exchange|FileScan", plan)
    assert nodes == ["HashAggregate", "Exchange", "HashAggregate", "FileScan"]
    assert "IsNotNull(customer_id)" in plan and "GreaterThan(price,0.0)" in plan


@pytest.mark.parametrize(
    "query",
    [customers.customer_rfm, cleaning.validate_clean_output, daily.daily_metrics],
)
def test_raw_lines_are_aggregated_before_shuffle(spark, large_tables, query):
    nodes = re.findall(
        r"Aggregate|Exchange|FileScan", get_executed_plan(query(spark, large_tables))
    )
    assert {parent for parent, node in zip(nodes, nodes[1:]) if node == "FileScan"} == {
        "Aggregate"
    }
