from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    MONDAY,
    DST_GAP_TIME,
    to_export_csv,
    write_tables,
    write_file_tree,
    ledger,
    line,
    make_raw_df,
    make_received_df,
    collect_sorted_rows,
)
from tillwise.operators.cleaning import add_derived_columns, add_revenue, sales_lines
from tillwise.operators.daily import aggregate_daily_totals
from tillwise.operators.rfm import customer_rfm
from tillwise.streaming import line_log, store
from tillwise.streaming.customers import CustomerRfm, read_candidate_orders
from tillwise.streaming.exports import ExportIngestion
from tillwise.streaming.feeds import read_export_stream, read_line_stream
from tillwise.streaming.line_log import read_duplicate_candidates
from tillwise.streaming.quality import FeedQuality
from tillwise.streaming.sales import (
    SALES_LOG,
    DailyMarketSales,
    DailySales,
    RevenueAlerts,
    SalesLines,
)
from tillwise.streaming.store import Batch

HISTORICAL_LINES = [
    line(-400, invoice="old", price=price) for price in (1.0, 1.0, 2.0)
] + [line(-300, customer_id=5)]


def with_received_at(day: int, rows: list[dict]) -> list[dict]:
    return [
        row | {"received_at": MONDAY + timedelta(days=day, hours=1)} for row in rows
    ]


RESENT_LINES = [
    line(0, quantity=9),
    line(0, description=None, country=None),
    line(invoice_ts=None, quantity=8),
]
DELIVERIES = [
    with_received_at(
        0,
        [
            *RESENT_LINES,
            RESENT_LINES[0],
            line(0, invoice="C1"),
            line(0, customer_id=None),
            line(0, price=0.0),
        ],
    ),
    with_received_at(9, [line(9, invoice="C2")]),
    with_received_at(
        40,
        [
            *RESENT_LINES,
            line(0, stock_code="A1 "),
            line(0, invoice="2", customer_id=12),
            line(40, invoice="old"),
        ],
    ),
    with_received_at(
        70,
        [
            RESENT_LINES[2],
            line(40, invoice=None, customer_id=13),
            line(70, country="France", quantity=-1),
        ],
    ),
]


def expected_table(spark, kind: str):
    """Return the rows expected from a full recompute over all deliveries."""
    sales = sales_lines(
        make_received_df(spark, [row for delivery in DELIVERIES for row in delivery])
    )
    timestamped_df = add_revenue(sales).filter("invoice_ts IS NOT NULL")
    quality_rows = [
        (date(2024, 1, 1), 7, 1, 1, 0, 1, 0, 1),
        (date(2024, 1, 10), 1, 1, 0, 0, 0, 0, 0),
        (date(2024, 2, 10), 6, 0, 0, 0, 0, 4, 3),
        (date(2024, 3, 11), 3, 0, 0, 1, 0, 1, 1),
    ]
    market_columns = (
        "daily_revenue",
        "daily_quantity",
        "line_count",
        "daily_order_volume",
        "unique_customers",
    )
    return {
        "sales": lambda: collect_sorted_rows(add_derived_columns(sales)),
        "daily": lambda: collect_sorted_rows(aggregate_daily_totals(timestamped_df)),
        "markets": lambda: collect_sorted_rows(
            aggregate_daily_totals(timestamped_df, ["country"]),
            "country",
            "date",
            *market_columns,
        ),
        "alerts": lambda: collect_sorted_rows(
            add_revenue(sales).selectExpr("*", "2.75D").filter("revenue > 2.75")
        ),
        "customers": lambda: collect_sorted_rows(
            customer_rfm(timestamped_df.union(ledger(spark, HISTORICAL_LINES)))
        ),
        "quality": lambda: quality_rows,
    }[kind]()


def open_table(spark, kind: str, root: str):
    if kind == "alerts":
        return RevenueAlerts(spark, root, ledger(spark, HISTORICAL_LINES))
    if kind == "customers":
        table = CustomerRfm(spark, root)
        table.start_from(ledger(spark, HISTORICAL_LINES))
        return table
    return {
        "sales": SalesLines,
        "daily": DailySales,
        "markets": DailyMarketSales,
        "quality": FeedQuality,
    }[kind](spark, root)


def inject_failure_before_commit(table) -> None:
    """Make the table's next batch fail after all its writes, just before the commit."""
    original_update = table.update

    def update_then_fail(batch, rows):
        original_update(batch, rows)
        raise InterruptedError

    table.update = update_then_fail


@pytest.mark.parametrize(
    "kind", ["sales", "daily", "markets", "alerts", "customers", "quality"]
)
def test_incremental_result_matches_full_recompute_after_failure_and_replay(
    spark, tmp_path, kind
):
    root = str(tmp_path / "table")
    input_dir = tmp_path / "inbox"
    for index, delivery in enumerate(DELIVERIES):
        write_tables(input_dir / f"month_{index}", invoice_lines=delivery)
        if index == 2:
            failing_table = open_table(spark, kind, root)
            rows_before = collect_sorted_rows(failing_table.current())
            inject_failure_before_commit(failing_table)
            with pytest.raises(InterruptedError):
                failing_table.apply_deliveries(str(input_dir))
            assert collect_sorted_rows(failing_table.current()) == rows_before
        else:
            open_table(spark, kind, root).apply_deliveries(str(input_dir))
    table = open_table(spark, kind, root)
    table.apply("month_0", make_received_df(spark, DELIVERIES[0]))
    assert collect_sorted_rows(table.current().drop("last_ts")) == expected_table(
        spark, kind
    )


@pytest.mark.parametrize("kind", ["daily", "customers", "quality"])
def test_result_is_independent_of_batch_order_and_compaction(
    spark, tmp_path, monkeypatch, kind
):
    monkeypatch.setattr(store, "MERGED_AT_ONCE", 2)
    table = open_table(spark, kind, str(tmp_path))
    for index in (3, 0, 2, 1):
        table.apply(str(index), make_received_df(spark, DELIVERIES[index]))
    assert collect_sorted_rows(table.current().drop("last_ts")) == expected_table(
        spark, kind
    )


def count_scanned_rows(df) -> int:
    """Execute the DataFrame and return the number of rows its Parquet scan outputs to downstream filters."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    while not plan.nodeName().startswith("Scan parquet"):
        child_getters = {
            "AdaptiveSparkPlan": plan.executedPlan,
            "ResultQueryStage": plan.plan,
        }
        plan = child_getters.get(plan.nodeName(), plan.children().head)()
    return plan.metrics().apply("numOutputRows").value()


def test_compaction_limits_number_of_batch_directories_read(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "MERGED_AT_ONCE", 3)
    table = SalesLines(spark, str(tmp_path))
    dir_counts = []
    for day in range(12):
        table.apply(str(day), make_received_df(spark, [line(0), line(5 * day)]))
        dir_counts.append(
            len(
                {
                    path.split("batch=")[1].split("/")[0]
                    for path in table.current().inputFiles()
                }
            )
        )
    assert dir_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2, 3, 2]
    assert table.current().count() == 12


def test_small_delivery_does_not_scan_historical_orders(spark, tmp_path):
    table = CustomerRfm(spark, str(tmp_path))
    table.start_from(
        ledger(
            spark,
            [
                line(-400, invoice=str(500_000 + n), customer_id=n % 50)
                for n in range(5000)
            ],
        )
    )
    table.apply("first", make_received_df(spark, [line(0, invoice="600001")]))
    orders = make_raw_df(
        spark,
        [
            line(invoice=invoice)
            for invoice in ("600001", "600002", " C600003", "A600004")
        ],
    )
    assert (
        count_scanned_rows(read_candidate_orders(Batch(table.snapshot()), orders)) == 1
    )


def test_stream_loses_no_rows_after_checkpoint_loss(spark, tmp_path):
    table = SalesLines(spark, str(tmp_path / "table"))
    input_dir = tmp_path / "inbox"
    for index, delivery in enumerate(DELIVERIES):
        write_tables(input_dir / str(index), invoice_lines=delivery)
        table.follow(
            read_line_stream(spark, str(input_dir)),
            progress=str(tmp_path / f"progress-{index}"),
        ).awaitTermination()
    assert collect_sorted_rows(table.current()) == expected_table(spark, "sales")


def test_delivery_updates_only_affected_dates(spark, tmp_path):
    table = DailySales(spark, str(tmp_path))
    table.apply("first", make_received_df(spark, [line(day) for day in range(40)]))
    table.apply("second", make_received_df(spark, [line(3, invoice="late"), line(45)]))
    revisions = spark.read.parquet(str(tmp_path / "days")).groupBy("date").count()
    assert collect_sorted_rows(revisions.filter("count > 1")) == [(date(2024, 1, 4), 2)]


def test_sparse_batch_over_many_days_reads_only_duplicate_candidates(spark, tmp_path):
    table = SalesLines(spark, str(tmp_path))
    month_rows = [
        line(day, invoice=str(n), country=None) for day in range(30) for n in range(9)
    ]
    table.apply("first", make_received_df(spark, month_rows))
    table.apply(
        "evenings",
        make_received_df(
            spark,
            [line(day + 0.4, invoice=str(n)) for day in range(30) for n in range(9)],
        ),
    )
    sparse_batch = [line(day, country=None) for day in range(30)] + [
        line(30, invoice=str(n)) for n in range(50)
    ]
    candidates_df = read_duplicate_candidates(
        Batch(table.snapshot()), SALES_LOG, make_raw_df(spark, sparse_batch)
    )
    assert (count_scanned_rows(candidates_df), candidates_df.count()) == (270, 30)
    table.apply("thin", make_received_df(spark, sparse_batch))
    assert table.current().count() == 320 + 270


@pytest.mark.parametrize(("most_hashes", "lines_met"), [(100, 11), (5, 201)])
def test_large_batch_hashes_only_late_arriving_lines(
    spark, tmp_path, monkeypatch, most_hashes, lines_met
):
    monkeypatch.setattr(line_log, "BROADCAST_LINES", most_hashes)
    table = SalesLines(spark, str(tmp_path))
    null_ts_row = line(invoice_ts=None)
    rows = [line(day, invoice=str(n)) for day in range(20) for n in range(20)]
    table.apply("first", make_received_df(spark, [*rows[:200], null_ts_row]))
    large_batch = [*rows[200:], *rows[:200:20], null_ts_row, line(3, invoice="late")]
    assert (
        read_duplicate_candidates(
            Batch(table.snapshot()), SALES_LOG, make_raw_df(spark, large_batch)
        ).count()
        == lines_met
    )
    table.apply("large", make_received_df(spark, large_batch))
    assert table.current().count() == 402


def test_lateness_uses_wall_clock_time_across_dst(spark, tmp_path):
    sold_at = DST_GAP_TIME - timedelta(hours=2)
    delays = timedelta(hours=24), timedelta(hours=24, seconds=1)
    table = FeedQuality(spark, str(tmp_path))
    table.apply(
        "only",
        make_received_df(
            spark,
            [line(invoice_ts=sold_at, received_at=sold_at + delay) for delay in delays],
        ),
    )
    assert collect_sorted_rows(table.current(), "total_rows", "late_rows") == [(2, 1)]


def test_stream_resumes_after_failed_batch(spark, tmp_path):
    root = str(tmp_path / "table")
    input_dir = tmp_path / "inbox"
    for index, delivery in enumerate(DELIVERIES):
        write_tables(input_dir / str(index), invoice_lines=delivery)
        table = SalesLines(spark, root)
        if index == 2:
            inject_failure_before_commit(table)
            with pytest.raises(StreamingQueryException):
                table.follow(read_line_stream(spark, str(input_dir))).awaitTermination()
        else:
            table.follow(read_line_stream(spark, str(input_dir))).awaitTermination()
    assert collect_sorted_rows(SalesLines(spark, root).current()) == expected_table(
        spark, "sales"
    )


def test_export_files_are_ingested_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    file_batches = [
        {"empty.csv": b""},
        {
            "a b/first.csv": to_export_csv(
                [line(price=2.5), line(1, customer_id=None)]
            ),
            "skip.txt": to_export_csv([line()]),
        },
        # Synthetic test case: the second file ends with a truncated record.
        {
            "_late/.second.csv": to_export_csv([line(invoice_ts=None, price=None)] * 2)
            + b"\n1,A1"
        },
    ]
    for files in file_batches:
        source = write_file_tree(input_dir, files)
        failing_table = ExportIngestion(spark, str(tmp_path / "table"), source)
        inject_failure_before_commit(failing_table)
        with pytest.raises(StreamingQueryException):
            failing_table.follow(read_export_stream(spark, source)).awaitTermination()
        table = ExportIngestion(spark, str(tmp_path / "table"), source)
        table.follow(read_export_stream(spark, source)).awaitTermination()
    assert collect_sorted_rows(table.file_totals()) == [
        ("_late/.second.csv", 2, 0, 0.0, None, None),
        ("a b/first.csv", 2, 1, 3.5, MONDAY, MONDAY + timedelta(days=1)),
    ]
    assert collect_sorted_rows(table.unreadable()) == [
        ("_late/.second.csv", "field_count", "1,A1")
    ]
