"""Tests for the multi-stage pipeline, the CLI and output directory handling."""

from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest

from tests import brute_force
from tests.builders import (
    to_export_csv,
    write_tables,
    write_file_tree,
    line,
    collect_sorted_rows,
    generate_sales_lines,
)
from tillwise import cli
from tillwise.plans import all_stages
from tillwise.schema import LINE_COLUMNS
from tillwise.sources.storage import get_checkpoint_dir
from tillwise.sources.tables import write_table


def expected_totals(rows: list[dict]) -> list[tuple]:
    clean_df = brute_force.clean(pd.DataFrame(rows)[list(LINE_COLUMNS)])
    timestamped_df = clean_df.dropna(subset="invoice_ts")
    num_days = (
        timestamped_df.invoice_ts.max().date() - timestamped_df.invoice_ts.min().date()
    ).days + 1

    def compute_key_totals(key: str) -> tuple:
        return timestamped_df[key].nunique(), pytest.approx(
            timestamped_df.dropna(subset=key).revenue.sum()
        )

    return [
        ("clean_lines", len(clean_df), pytest.approx(clean_df.revenue.sum())),
        ("country_segments", *compute_key_totals("country")),
        ("customer_rfm", *compute_key_totals("customer_id")),
        ("customer_segments", *compute_key_totals("customer_id")),
        ("daily_series", num_days, pytest.approx(timestamped_df.revenue.sum())),
        ("forecast", 60 if num_days > 58 else 0, None),
        (
            "monthly_revenue",
            timestamped_df.invoice_ts.dt.month.nunique(),
            pytest.approx(timestamped_df.revenue.sum()),
        ),
        ("product_segments", *compute_key_totals("description")),
    ]


def test_interrupted_run_resumes_at_first_pending_stage(spark, tmp_path, monkeypatch):
    rows = [
        *generate_sales_lines(65),
        line(invoice_ts=None, customer_id=99),
        line(description=None, country=None),
    ] * 2
    source = write_file_tree(tmp_path / "in", {"lines.csv": to_export_csv(rows)})
    output = tmp_path / "out"

    def get_pending_stage_names() -> list[str]:
        return [
            stage.name for stage in all_stages.get_pending_stages(spark, str(output))
        ]

    def fail_after_partial_write(lines, output_dir):
        write_table(lines.limit(1), output_dir, "customer_segments")
        raise InterruptedError

    exploration, segmentation, _ = all_stages.ANALYSES
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            all_stages,
            "ANALYSES",
            (exploration, segmentation._replace(analyse=fail_after_partial_write)),
        )
        all_stages.run_all_stages(spark, source, str(output))
    assert get_pending_stage_names() == ["segmentation", "forecasting"]

    rfm_files_before = set((output / "customer_rfm").iterdir())
    assert collect_sorted_rows(
        all_stages.run_all_stages(spark, "no longer needed", str(output))
    ) == expected_totals(rows)
    assert set((output / "customer_rfm").iterdir()) == rfm_files_before
    assert get_pending_stage_names() == []

    (output / "product_segments" / "_SUCCESS").unlink()
    assert get_pending_stage_names() == ["segmentation", "forecasting"]
    (output / "_finished" / "cleaning").touch()
    assert get_pending_stage_names() == ["exploration", "segmentation", "forecasting"]


def test_short_history_produces_empty_forecast(spark, tmp_path):
    rows = generate_sales_lines(20)
    output = str(tmp_path / "out")
    cli.main(
        [
            "all",
            "--input",
            write_file_tree(tmp_path / "in", {"lines.csv": to_export_csv(rows)}),
            "--output",
            output,
        ]
    )
    assert collect_sorted_rows(
        all_stages.compute_control_totals(spark, output)
    ) == expected_totals(rows)


def test_downstream_commands_read_etl_output(spark, tmp_path, capsys):
    source = write_file_tree(
        tmp_path / "in", {"lines.csv": to_export_csv(generate_sales_lines(65))}
    )
    cli.main(["etl", "--input", source, "--output", str(tmp_path / "etl")])
    assert "Remove duplicates" in capsys.readouterr().out
    path_args = (
        "--input",
        str(tmp_path / "etl" / "clean_lines"),
        "--output",
        str(tmp_path / "new" / "out"),
    )
    commands = {
        "explore": "top_product",
        "segment --product-k 5": "Segment 5",
        "forecast": "daily_order_volume",
        "backtest": "wape",
        "rolling-backtest": "folds_won",
    }
    for command, expected_output in commands.items():
        cli.main([*command.split(), *path_args])
        assert expected_output in capsys.readouterr().out
    assert (
        spark.read.parquet(str(tmp_path / "new" / "out" / "key_insights"))
        .first()
        .peak_weekday
        == "Thursday"
    )


@pytest.mark.parametrize(
    ("command", "shown"),
    [("follow alerts", "|90.0"), ("deliveries customers", "|93.0")],
)
def test_incremental_table_commands(spark, tmp_path, capsys, command, shown):
    ledger_dir = write_tables(
        tmp_path / "closed", ledger_lines=[line(), line(price=2.0)]
    )
    write_tables(tmp_path / "inbox" / "first", invoice_lines=[line(quantity=90)])
    path_args = (
        "--input",
        str(tmp_path / "inbox"),
        "--output",
        str(tmp_path / "out"),
        "--ledger",
        ledger_dir,
    )
    cli.main([*command.split(), *path_args])
    assert shown in capsys.readouterr().out


def test_query_command_runs_named_query(spark, small_tables, tmp_path):
    cli.main(
        ["query", "price_bands", "--input", small_tables, "--output", str(tmp_path)]
    )
    assert spark.read.parquet(str(tmp_path / "price_bands")).count() == 5


def test_missing_input_exits_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(
            ["segment", "--input", str(tmp_path / "absent"), "--output", str(tmp_path)]
        )
    assert "Input not found" in capsys.readouterr().err


def test_write_table_overwrites_existing_table_but_not_unrelated_files(spark, tmp_path):
    write_table(spark.range(5), str(tmp_path), "table")
    assert write_table(spark.range(2), str(tmp_path), "table").count() == 2
    write_file_tree(tmp_path, {"papers/notes.txt": b"keep"})
    with pytest.raises(FileExistsError):
        write_table(spark.range(2), str(tmp_path), "papers")
    assert Path(tmp_path, "papers/notes.txt").read_bytes() == b"keep"


def test_cluster_requires_shared_checkpoint_dir():
    def make_cluster_session(conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda path: None,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_checkpoint_dir(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    assert get_checkpoint_dir(
        make_cluster_session({"spark.sql.warehouse.dir": "hdfs:///tables"})
    ).startswith("hdfs:///tables/")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(
            make_cluster_session(
                {"spark.sql.warehouse.dir": "file:/home/me/spark-warehouse"}
            )
        )
