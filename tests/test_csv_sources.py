import csv
import io
import random
from collections import Counter
from datetime import datetime

import pytest

from tests import brute_force
from tests.builders import (
    EXPORT_HEADER,
    DST_GAP_TIME,
    read_archived_files,
    write_tables,
    write_file_tree,
    ledger,
    line,
    collect_sorted_rows,
)
from tillwise.operators.cleaning import add_time_parts
from tillwise.plans.intake import load_clean_files, load_exports, load_for_analysis
from tillwise.queries import files
from tillwise.schema import CLEAN_LINE_SCHEMA, LEDGER_LINE_SCHEMA
from tillwise.sources import csv_records
from tillwise.sources.clean_files import read_clean_csv, write_clean_csv
from tillwise.sources.csv_layout import RAW_EXPORT_LAYOUT
from tillwise.sources.csv_lines import ParsedFiles, read_csv_files

CLEAN_HEADER = f"{EXPORT_HEADER},Total_Revenue"

# Synthetic test data: intentionally malformed files, with one defect per bad record.
EDGE_CASE_EXPORTS = {
    "a b/50%+[x]/plain.csv": (
        f'{EXPORT_HEADER}\r\n1,A,"CAFÉ 7"" MUG,\r\n\r\nBLUE\\",2,3/31/2024 1:30,1.5,11.0, France \r\n\r\n'
        'NA,"N/A",,NULL,nan,None,NaN,""'
    ),
    "reordered.csv": "\n Country ,CustomerID,Price,InvoiceDate,Quantity,Description,StockCode,InvoiceNo,Note\n"
    "X,12,-3.45,12/1/2024 18:02,-12,none,B,C2,ignored\n",
    "damaged.csv": f"{EXPORT_HEADER}\n1,A,D,2\n1,A,D,2,1/1/2024 8:00,1,1,X,extra\n \n"
    "1,A,D,2.5,1/1/2024 8:00,1,1,X\n1,A,D,99999999999999999999,1/1/2024 8:00,1,1,X\n"
    "1,A,D,2,2/30/2024 8:00,1,1,X\n1,A,D,2,1/1/2024 24:00,1,1,X\n1,A,D,2,1/1/2024 8:00,Infinity,1,X\n"
    "1,A,D,2,1/1/2024 8:00,1,1.5,X\n",
    "no price.csv": "Invoice,StockCode,Description,Quantity,InvoiceDate,Customer ID,Country\n1,A,D,2,,1,X\n",
    "header only.csv": EXPORT_HEADER,
    "blank.csv": "\r\n\n",
    "nothing/zero.csv": "",
    "old.csv.bak": EXPORT_HEADER,
    "shouting.CSV": EXPORT_HEADER,
}


def read_exports(spark, source: str) -> ParsedFiles:
    return read_csv_files(spark, source, RAW_EXPORT_LAYOUT)


def encode_files(texts: dict[str, str], encoding: str) -> dict[str, bytes]:
    return {path: text.encode(encoding) for path, text in texts.items()}


def to_archive_rows(contents: dict[str, bytes]) -> list[dict]:
    return [
        {"file_path": path, "file_bytes": content} for path, content in contents.items()
    ]


def test_edge_case_exports_are_parsed_or_quarantined_with_reason(spark, tmp_path):
    source = write_file_tree(
        tmp_path / "in {1}", encode_files(EDGE_CASE_EXPORTS, "latin-1")
    )
    outputs = load_exports(spark, source, str(tmp_path / "out"))

    assert collect_sorted_rows(outputs["lines"]) == [
        ("a b/50%+[x]/plain.csv", *[None] * 8),
        (
            "a b/50%+[x]/plain.csv",
            "1",
            "A",
            'CAFÉ 7" MUG,\r\n\r\nBLUE\\',
            2,
            DST_GAP_TIME,
            1.5,
            11,
            " France ",
        ),
        (
            "reordered.csv",
            "C2",
            "B",
            "none",
            -12,
            datetime(2024, 12, 1, 18, 2),
            -3.45,
            12,
            "X",
        ),
    ]
    assert Counter(row.reason for row in outputs["unreadable_records"].collect()) == {
        "missing_columns": 1,
        "field_count": 3,
        "malformed_quantity": 2,
        "malformed_invoice_ts": 2,
        "malformed_price": 1,
        "malformed_customer_id": 1,
    }
    expected_report = [
        ("a b/50%+[x]/plain.csv", "ok", "Invoice", "Customer ID", 2, 0),
        ("blank.csv", "empty", None, None, 0, 0),
        ("damaged.csv", "ok", "Invoice", "Customer ID", 9, 9),
        ("header only.csv", "ok", "Invoice", "Customer ID", 0, 0),
        ("no price.csv", "missing_columns", "Invoice", "Customer ID", 1, 1),
        ("nothing/zero.csv", "empty", None, None, 0, 0),
        ("reordered.csv", "ok", "InvoiceNo", "CustomerID", 1, 0),
    ]
    assert collect_sorted_rows(outputs["file_report"]) == expected_report

    archive = write_tables(
        tmp_path / "tables",
        export_files=to_archive_rows(encode_files(EDGE_CASE_EXPORTS, "latin-1")),
    )
    skipped = [
        (path, "skipped", None, None, 0, 0) for path in ("old.csv.bak", "shouting.CSV")
    ]
    assert collect_sorted_rows(files.export_file_report(spark, archive)) == sorted(
        expected_report + skipped
    )


def test_reads_single_file_source(spark, tmp_path):
    folder = write_file_tree(tmp_path, encode_files(EDGE_CASE_EXPORTS, "latin-1"))
    lines = read_exports(spark, f"{folder}/reordered.csv").lines()
    assert collect_sorted_rows(lines, "file_path", "invoice") == [
        ("reordered.csv", "C2")
    ]


@pytest.mark.parametrize("source", ["absent", "."])
def test_raises_when_source_has_no_exports(spark, tmp_path, source):
    write_file_tree(tmp_path, {"notes.txt": b"x"})
    with pytest.raises(FileNotFoundError):
        read_exports(spark, str(tmp_path / source))


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_chunked_read_preserves_record_boundaries(
    spark, tmp_path, monkeypatch, line_end
):
    rng = random.Random(1)
    buffer = io.StringIO(newline="")
    buffer.write(line_end * 700 + EXPORT_HEADER + line_end)
    for invoice in range(300):
        # Synthetic test data: random runs of CSV special characters, some longer than one chunk.
        description = "".join(
            rng.choices(
                ["é", '"', ",", "\n", "\r\n", " "], k=rng.choice([0, 3, 40, 1500])
            )
        )
        csv.writer(buffer, lineterminator=line_end).writerow(
            [invoice, "A", description, 1, "1/2/2024 8:00", 1.5, 7, "X"]
        )
        buffer.write(line_end * rng.randrange(2))
    content = buffer.getvalue().rstrip().encode("latin-1")
    source = write_file_tree(
        tmp_path,
        {
            "big +[1].csv": content,
            "small.csv": EDGE_CASE_EXPORTS["reordered.csv"].encode(),
        },
    )

    unchunked_rows = collect_sorted_rows(read_exports(spark, source).lines())
    monkeypatch.setattr(csv_records, "PIECE_BYTES", 600)
    chunked_result = read_exports(spark, source)
    lines = collect_sorted_rows(chunked_result.lines())
    big_file_records = Counter(row[1:] for row in lines if row[0] == "big +[1].csv")
    assert big_file_records == Counter(brute_force.parse_valid_records(content))
    assert len(lines) == 301
    assert lines == unchunked_rows
    assert chunked_result.unreadable().isEmpty()


@pytest.mark.parametrize("records", [1000, 170_000], ids=["200 kB", "35 MB"])
def test_unescaped_quote_drops_no_records_at_any_file_size(spark, tmp_path, records):
    descriptions = ['7" MUG' if i == 10 else "x" * 175 for i in range(records)]
    text = "\n".join(
        [
            EXPORT_HEADER,
            *(
                f"{n},A,{description},1,1/2/2024 8:00,1.5,7,X"
                for n, description in enumerate(descriptions)
            ),
        ]
    )
    lines = read_exports(
        spark, write_file_tree(tmp_path, {"a.csv": text.encode()})
    ).lines()
    assert (
        lines.sort(lines.invoice.cast("int"))
        .select("description")
        .toArrow()[0]
        .to_pylist()
        == descriptions
    )


def test_malformed_quoting_yields_same_records_for_any_chunk_size(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(2)
    # Synthetic test data: random files made almost entirely of CSV special characters.
    fuzzed_files = {
        f"{n}.csv": "".join(rng.choices(['"', ",", "\n", "\r\n", "a"], k=300)).encode()
        for n in range(60)
    }
    source = write_file_tree(tmp_path, fuzzed_files)
    unchunked_rows = collect_sorted_rows(read_exports(spark, source).unreadable())
    monkeypatch.setattr(csv_records, "PIECE_BYTES", 7)
    assert (
        collect_sorted_rows(read_exports(spark, source).unreadable()) == unchunked_rows
    )


def test_reads_hidden_files_except_job_artifacts_in_clean_output(spark, tmp_path):
    names = [".c.csv", ".git/e.csv", "_b.csv", "_old/d.csv", "a.csv"]
    exports = write_file_tree(
        tmp_path / "_raw",
        dict.fromkeys(names, EDGE_CASE_EXPORTS["reordered.csv"].encode()),
    )
    clean_file = f"{CLEAN_HEADER}\n1,A,D,2,2024-01-01 08:00:00,1.5,7,X,3.0".encode()
    job_artifacts = ["_SUCCESS", ".a.csv.crc", "_temporary/0/part-0.csv"]
    clean_files = write_file_tree(
        tmp_path / "clean", dict.fromkeys(names + job_artifacts, clean_file)
    )
    for load, source in [(load_exports, exports), (load_clean_files, clean_files)]:
        outputs = load(spark, source, str(tmp_path / "out"))
        assert (
            collect_sorted_rows(outputs["lines"], "file_path")
            == collect_sorted_rows(outputs["file_report"], "file_path")
            == list(zip(names))
        )


def test_archived_exports_match_reference_csv_parser(spark, tables, tmp_path):
    archive = read_archived_files(tables, "export_files")
    valid_records = {
        path: brute_force.parse_valid_records(data)
        for path, data in archive.items()
        if path.endswith(".csv")
    }
    expected = Counter(
        (path, *record) for path, records in valid_records.items() for record in records
    )
    assert (
        Counter(
            collect_sorted_rows(
                read_exports(spark, write_file_tree(tmp_path, archive)).lines()
            )
        )
        == expected
    )

    report = files.export_file_report(spark, tables).collect()
    assert sorted(row.file_path for row in report) == sorted(archive)
    for row in report:
        rows = (
            brute_force.parse_csv_rows(archive[row.file_path], "latin-1")
            if row.file_path in valid_records
            else []
        )
        assert (
            row.records
            == len(rows[1:])
            == row.unreadable + len(valid_records.get(row.file_path, []))
        )
    unreadable_counts = Counter(
        row.file_path
        for row in files.unreadable_export_records(spark, tables).collect()
    )
    assert unreadable_counts == {
        row.file_path: row.unreadable for row in report if row.unreadable
    }


def test_branch_files_match_reference_csv_parser(spark, tables, tmp_path):
    def extract_time_parts(timestamp: datetime | None) -> tuple:
        return (
            (
                timestamp.month,
                timestamp.strftime("%A"),
                timestamp.hour,
                timestamp.isocalendar().week,
            )
            if timestamp
            else (None,) * 4
        )

    archive = read_archived_files(tables, "ledger_files")
    outputs = load_clean_files(
        spark, write_file_tree(tmp_path / "in", archive), str(tmp_path / "out")
    )
    assert Counter(collect_sorted_rows(outputs["lines"])) == Counter(
        (path, *record, *extract_time_parts(record[4]))
        for path, content in archive.items()
        for record in brute_force.parse_valid_records(content, clean=True)
    )
    assert outputs["file_report"].count() == len(archive)


def test_forecast_input_check_returns_first_matching_status(spark, tmp_path):
    valid_row = "1,A,D,2,2024-01-01 08:00:00,1.5,7,X,3.0"
    # Synthetic test data: each file is named after its expected status.
    texts = {
        "empty": "",
        "no_records": "Invoice\n",
        "missing_columns": f"{CLEAN_HEADER.replace('Invoice,', 'InvoiceNo,').replace('r ID', 'rID')}\n{valid_row}",
        "bad_date": f"{CLEAN_HEADER}\n{valid_row.replace('1.5', 'x')}\n{valid_row.replace('01-01', '04-31')}",
        "bad_number": f"{CLEAN_HEADER}\n{valid_row}\n{valid_row.replace('3.0', '£3')}",
        "ok": f"{CLEAN_HEADER}\n{valid_row},extra\n1,A\n\n1,A,D,2.5,NA,,guest,X,null",
    }
    folder = write_tables(
        tmp_path, ledger_files=to_archive_rows(encode_files(texts, "utf-8"))
    )
    assert collect_sorted_rows(files.forecast_input_check(spark, folder)) == [
        ("bad_date", "bad_date", 2, None),
        ("bad_number", "bad_number", 2, None),
        ("empty", "empty", 0, None),
        ("missing_columns", "missing_columns", 1, "Customer ID, Invoice"),
        ("no_records", "no_records", 0, None),
        ("ok", "ok", 3, None),
    ]


def test_clean_csv_round_trips_and_overwrites_existing_output(spark, tmp_path):
    texts = [
        " é ",
        '"',
        '""',
        'a,"b"',
        "\\",
        '\\"',
        "\t",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "\r",
        "#a",
        "none",
    ]
    rows = [line(invoice=text, description=text, country=text) for text in texts] + [
        line(
            invoice_ts=DST_GAP_TIME, price=1e-5, quantity=2**40, customer_id=2**60 + 1
        ),
        line(price=0.1 + 0.2, description="x" * 70_000, invoice=None, country=None),
    ]
    lines = add_time_parts(ledger(spark, rows)).select(*CLEAN_LINE_SCHEMA.names)
    path = str(tmp_path / "clean")
    write_clean_csv(lines.union(lines), path)
    write_clean_csv(lines, path)

    assert collect_sorted_rows(read_clean_csv(spark, path)) == collect_sorted_rows(
        lines
    )
    assert collect_sorted_rows(load_for_analysis(spark, path)) == collect_sorted_rows(
        lines, *LEDGER_LINE_SCHEMA.names
    )
    rows_per_file = [
        brute_force.parse_csv_rows(file.read_bytes(), "utf-8")
        for file in (tmp_path / "clean").glob("*.csv")
    ]
    assert {",".join(rows[0]) for rows in rows_per_file} == {
        f"{EXPORT_HEADER},Year,Month,DayOfWeek,Hour,Total_Revenue"
    }
    assert {row[4] for rows in rows_per_file for row in rows[1:]} == {
        "2024-01-01 10:00:00",
        "2024-03-31 01:30:00",
    }


def test_parquet_input_accepts_csv_header_names(spark, tmp_path):
    lines = ledger(spark, [line(), line(country=None)])
    header = CLEAN_HEADER.replace("Invoice,", " InvoiceNo ,").split(",")
    lines.withColumn("customer_id", lines.customer_id.cast("double")).toDF(
        *header
    ).write.parquet(f"{tmp_path}/t")
    loaded = load_for_analysis(spark, f"{tmp_path}/t", "parquet")
    assert (loaded.dtypes, collect_sorted_rows(loaded)) == (
        lines.dtypes,
        collect_sorted_rows(lines),
    )


def test_analysis_rejects_empty_or_malformed_input(spark, tmp_path):
    texts = {
        "none.csv": CLEAN_HEADER,
        "bad.csv": f"{CLEAN_HEADER}\n1,A,D,twelve,2024-01-01 08:00:00,1,7,X,1",
    }
    folder = write_file_tree(tmp_path, encode_files(texts, "utf-8"))
    with pytest.raises(ValueError, match="no rows"):
        load_for_analysis(spark, f"{folder}/none.csv")
    with pytest.raises(ValueError, match="bad.csv .*malformed_quantity"):
        load_for_analysis(spark, folder)
    with pytest.raises(FileNotFoundError, match="run the cleaning job"):
        read_clean_csv(spark, folder)
