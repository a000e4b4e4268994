"""Test that stages holding a whole input split in memory scale by adding tasks, keeping task size bounded."""

import math

import pytest

from tests.builders import write_tables, line, write_file_per_row, collect_sorted_rows
from tillwise import session
from tillwise.queries import cleaning
from tillwise.session import SMALL_SPLIT_BYTES, small_splits
from tillwise.sources.storage import checkpoint
from tillwise.sources.tables import invoice_lines
from tillwise.streaming.sales import DailyMarketSales

SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
PARTITION_SETTING = "spark.sql.shuffle.partitions"


def count_first_stage_tasks(spark, job_group: str, action) -> int:
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    first_job = tracker.getJobInfo(min(tracker.getJobIdsForGroup(job_group)))
    return tracker.getStageInfo(min(first_job.stageIds)).numTasks


@pytest.mark.parametrize(
    ("given", "inside"), [("1g", str(SMALL_SPLIT_BYTES)), ("1m", "1m")]
)
def test_split_size_never_increases_and_is_restored_on_error(
    spark, setting, given, inside
):
    setting(SPLIT_SETTING, given)
    with pytest.raises(InterruptedError), small_splits(spark):
        assert spark.conf.get(SPLIT_SETTING) == inside
        raise InterruptedError
    assert spark.conf.get(SPLIT_SETTING) == given


@pytest.mark.parametrize(
    "query",
    [
        cleaning.rejected_lines,
        cleaning.clean_transactions,
        cleaning.iqr_fences,
        cleaning.approx_iqr_fences,
        cleaning.cleaning_funnel,
        cleaning.consistency_audit,
        cleaning.quality_scorecard,
    ],
)
def test_deduplication_uses_small_splits(spark, tmp_path, query):
    """Spark assigns each file a 4 MB open cost, so 64 files simulate 256 MB of input."""
    data_dir = write_file_per_row(
        tmp_path, [line(invoice=str(n // 2)) for n in range(64)]
    )
    assert (
        count_first_stage_tasks(spark, data_dir, lambda: query(spark, data_dir)) >= 16
    )


def count_max_stage_tasks(spark, job_group: str, action) -> int:
    count_first_stage_tasks(spark, job_group, action)
    tracker = spark.sparkContext.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    return max(info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info)


@pytest.fixture
def twelve_partitions_worth(tmp_path, setting, monkeypatch) -> str:
    """Write one file of 32 duplicated lines that needs 12 shuffle partitions, and configure the session for 2."""
    data_dir = write_tables(
        tmp_path / "inbox" / "month",
        invoice_lines=[line(invoice=str(n % 32)) for n in range(64)],
    )
    file_size = (tmp_path / "inbox" / "month" / "invoice_lines.parquet").stat().st_size
    monkeypatch.setattr(
        session, "INPUT_BYTES_PER_PARTITION", math.ceil(file_size / 12), raising=False
    )
    setting(PARTITION_SETTING, 2)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    return data_dir


@pytest.mark.parametrize(("given", "inside"), [("2", "12"), ("50", "50")])
def test_shuffle_partitions_never_decrease_and_are_restored_on_error(
    spark, setting, twelve_partitions_worth, given, inside
):
    setting(PARTITION_SETTING, given)
    with pytest.raises(InterruptedError), session.small_tasks(
        invoice_lines(spark, twelve_partitions_worth)
    ):
        assert spark.conf.get(PARTITION_SETTING) == inside
        raise InterruptedError
    assert spark.conf.get(PARTITION_SETTING) == given


def test_estimated_input_size_does_not_add_partitions(spark, twelve_partitions_worth):
    lines_df = invoice_lines(spark, twelve_partitions_worth)
    with session.small_tasks(
        checkpoint(lines_df.join(lines_df.select("invoice"), "invoice"))
    ):
        assert spark.conf.get(PARTITION_SETTING) == "2"


def test_audit_task_count_scales_with_input_size(spark, twelve_partitions_worth):
    def run_audit():
        assert collect_sorted_rows(
            cleaning.consistency_audit(spark, twelve_partitions_worth)
        ) == [(64, 0, 0, 0, 0, 0, 32)]

    assert count_max_stage_tasks(spark, twelve_partitions_worth, run_audit) == 12


@pytest.mark.parametrize(
    "query",
    [
        cleaning.quality_scorecard,
        cleaning.rejected_lines,
        cleaning.clean_transactions,
        cleaning.iqr_fences,
        cleaning.approx_iqr_fences,
    ],
)
def test_scoring_and_cleaning_task_counts_scale_with_input_size(
    spark, twelve_partitions_worth, query
):
    data_dir = twelve_partitions_worth
    assert count_max_stage_tasks(spark, data_dir, lambda: query(spark, data_dir)) == 12


def test_merge_task_count_scales_with_delivery_size(
    spark, tmp_path, twelve_partitions_worth
):
    table = DailyMarketSales(spark, str(tmp_path / "markets"))
    input_dir = str(tmp_path / "inbox")
    assert (
        count_max_stage_tasks(
            spark, input_dir, lambda: table.apply_deliveries(input_dir)
        )
        >= 12
    )
    assert collect_sorted_rows(
        table.current(), "line_count", "daily_order_volume", "unique_customers"
    ) == [(32, 32, 1)]
    assert spark.conf.get(PARTITION_SETTING) == "2"
