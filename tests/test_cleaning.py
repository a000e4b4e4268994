import numpy as np
import pytest

from tests.builders import (
    write_tables,
    write_file_tree,
    ledger,
    line,
    make_raw_df,
    collect_sorted_rows,
)
from tillwise.operators import cleaning, outliers, quality
from tillwise.operators.products import price_bands
from tillwise.operators.rfm import customer_rfm
from tillwise.plans.etl import run_etl
from tillwise.queries import cleaning as queries
from tillwise.sources.csv_layout import RAW_EXPORT_LAYOUT
from tillwise.sources.csv_lines import read_csv_files
from tillwise.sources.tables import invoice_lines

# Synthetic test data, small enough to verify the expected results by hand.
EXPORT = """Invoice,StockCode,Description,Quantity,InvoiceDate, Price ,Customer ID,Country
1001,A1,RED BAG,2,12/1/2010 8:26,1.00,11.0,United Kingdom
1001,A1,RED BAG,2,12/1/2010 8:26,1.00,11.0,United Kingdom
1001,B2,"CAFÉ 7"" MUG, BLUE",4,12/1/2010 8:26,2.00,11.0,United Kingdom
C1002,A1,RED BAG,-2,12/1/2010 9:00,1.00,11.0,United Kingdom
1003,A1,RED BAG,3,12/2/2010 23:00,1.00,12.0,France
1004,C3,,5,12/2/2010 10:00,3.00,,United Kingdom
1005,C3,SET OF 3 TINS,1,12/3/2010 11:00,0.00,13.0,EIRE
1005,D4,OAK CHEST,500,12/3/2010 11:00,9.00,13.0,EIRE
1006,C3,SET OF 3 TINS,6,12/5/2010 10:00,3.00,11.0,United Kingdom
1007,B2,"CAFÉ 7"" MUG, BLUE",5,12/5/2010 12:00,2.00,13.0,EIRE
1007,E5,GLASS VASE,4,12/5/2010 12:00,6.00,13.0,EIRE
1008,A1,RED BAG,-1,12/5/2010 13:00,1.00,12.0,France
"""


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    return write_file_tree(
        tmp_path_factory.mktemp("exports"), {"lines.csv": EXPORT.encode("latin-1")}
    )


@pytest.fixture(scope="module")
def job(spark, source, tmp_path_factory):
    return run_etl(spark, source, str(tmp_path_factory.mktemp("etl")))


def test_etl_reports_account_for_every_row(job):
    assert collect_sorted_rows(job["consistency_audit"]) == [(12, 1, 2, 0, 1, 0, 1)]
    assert collect_sorted_rows(job["cleaning_funnel"], "step_no", "rows_after") == list(
        enumerate([11, 10, 9, 7, 5, 5], start=1)
    )
    assert collect_sorted_rows(
        job["validation"], "row_count", "total_revenue", "passed"
    ) == [(5, 41.0, True)]
    assert collect_sorted_rows(
        job["raw_missing_values"].where("missing > 0"),
        "position",
        "column_name",
        "missing_pct",
    ) == [
        (1, "customer_id", 8.33),
        (2, "description", 8.33),
    ]


def test_price_fences_are_computed_after_quantity_filter(job):
    assert collect_sorted_rows(
        job["fences"],
        "column_name",
        "lower_fence",
        "upper_fence",
        "rows_in",
        "rows_kept",
    ) == [
        ("price", -1.0, 5.0, 6, 5),
        ("quantity", 0.5, 8.5, 7, 6),
    ]


def test_clean_output_supports_downstream_reports(job):
    lines = job["clean_lines"]
    assert ('CAFÉ 7" MUG, BLUE', "Wednesday", 8, 8.0) in collect_sorted_rows(
        lines, "description", "day_name", "hour", "revenue"
    )
    assert collect_sorted_rows(customer_rfm(lines, offset_days=0)) == [
        (11, 0, 2, 28.0),
        (12, 2, 1, 3.0),
        (13, 0, 1, 10.0),
    ]
    bands = collect_sorted_rows(price_bands(lines), "band_order", "lines", "revenue")
    assert bands[:3] == [(1, 2, 5.0), (2, 3, 36.0), (3, 0, None)]


def test_chained_cleaning_steps_match_etl_output(spark, source, job):
    lines = read_csv_files(spark, source, RAW_EXPORT_LAYOUT).lines()
    steps = (
        cleaning.drop_cancellations,
        cleaning.drop_duplicates,
        cleaning.require_customer,
        cleaning.keep_positive,
        outliers.iqr_filter,
        cleaning.add_derived_columns,
    )
    for step in steps:
        lines = lines.transform(step)
    assert collect_sorted_rows(lines) == collect_sorted_rows(job["clean_lines"])


def test_validation_failure_is_reported_but_not_fatal(spark, tmp_path, caplog):
    source = write_file_tree(
        tmp_path / "in",
        {"lines.csv": EXPORT.replace("France", "N/A").encode("latin-1")},
    )
    assert collect_sorted_rows(
        run_etl(spark, source, str(tmp_path / "out"))["validation"],
        "null_cells",
        "passed",
    ) == [(1, False)]
    assert "fail validation" in caplog.text


def test_only_uppercase_c_prefix_marks_cancellation(spark):
    lines = make_raw_df(
        spark, [line(invoice=invoice) for invoice in ("C1", "c1", " C1", "1C", None)]
    )
    assert collect_sorted_rows(cleaning.drop_cancellations(lines), "invoice") == [
        (None,),
        (" C1",),
        ("1C",),
        ("c1",),
    ]


def test_duplicate_check_is_null_safe_and_compares_text_exactly(spark):
    lines = ledger(
        spark, [line(description=text) for text in (None, None, None, "a", "A", "a ")]
    )
    assert collect_sorted_rows(quality.validate_output(lines), "duplicate_rows") == [
        (2,)
    ]


def test_percentages_round_half_to_even(spark):
    null_counts = {"a": 1, "b": 3, "c": 201, "d": 535}
    df = spark.range(20_000).selectExpr(
        *(f"if(id < {n}, NULL, id) AS {name}" for name, n in null_counts.items())
    )
    assert collect_sorted_rows(quality.missing_report(df), "missing_pct") == [
        (0.0,),
        (0.02,),
        (1.0,),
        (2.68,),
    ]


def test_reports_handle_empty_input(spark, tmp_path):
    folder = write_tables(tmp_path, invoice_lines=[])
    null_fences = [
        (name, None, None, None, None, 0, 0) for name in ("price", "quantity")
    ]
    assert (
        collect_sorted_rows(queries.iqr_fences(spark, folder))
        == collect_sorted_rows(queries.approx_iqr_fences(spark, folder))
        == null_fences
    )
    assert queries.clean_transactions(spark, folder).isEmpty()
    assert queries.outlier_box_stats(spark, folder).isEmpty()
    assert set(
        collect_sorted_rows(
            queries.cleaning_funnel(spark, folder),
            "removed",
            "pct_of_step",
            "pct_of_raw",
        )
    ) == {(0, 0, 0)}
    assert set(
        collect_sorted_rows(
            queries.quality_scorecard(spark, folder), "before_pct", "after_pct"
        )
    ) == {(None, None)}
    assert set(
        collect_sorted_rows(
            queries.missing_value_report(spark, folder), "missing", "missing_pct"
        )
    ) == {(0, 0.0)}


def test_approx_fences_stay_within_rank_error_bound(spark, tmp_path):
    rng = np.random.default_rng(3)
    quantity_price_pairs = zip(
        rng.geometric(0.001, 60_000).tolist(), rng.lognormal(size=60_000).tolist()
    )
    rows = [
        line(quantity=quantity, price=price) for quantity, price in quantity_price_pairs
    ]
    folder = write_tables(
        tmp_path,
        invoice_lines=[*rows, *rows[:9], line(quantity=None), line(invoice="C1")],
    )
    sales = cleaning.sales_lines(invoice_lines(spark, folder)).toArrow().to_pandas()
    report = {
        row.column_name: row
        for row in queries.approx_iqr_fences(spark, folder).collect()
    }
    for column in ("quantity", "price"):
        fence, values = report[column], sales[column]
        for p, quartile in ((0.25, fence.q1), (0.75, fence.q3)):
            assert (values < quartile).mean() <= p + 0.001
            assert (values <= quartile).mean() >= p - 0.001
        sales = sales[values.between(fence.lower_fence, fence.upper_fence)]
        assert (fence.rows_in, fence.rows_kept) == (len(values), len(sales))
