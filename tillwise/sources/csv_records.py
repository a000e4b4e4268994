"""Split CSV files into records and resolve a layout's columns from each file's header.

Spark's CSV reader assumes one column order for all files and cannot read from a binary column, so files
are parsed with SQL functions instead. Files in a directory and in an archive table share the same parser.

A *records* DataFrame has ``file_path``, the file's raw ``header``, the ``record`` and its
``fields``. ``positions`` holds the header index of each layout column, or -1 if the column is
missing. A file with no records produces one row with a null record.
"""

import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.numeric import coalesce_zero
from tillwise.functions.text import strip
from tillwise.operators.frames import projection_barrier
from tillwise.schema import ARCHIVED_FILE_SCHEMA
from tillwise.sources.csv_layout import HEADER_ALIASES, CsvLayout
from tillwise.sources.file_tree import FileTree

# Approximate size of the file chunks passed to Spark. Chunking bounds memory use without altering records.
PIECE_BYTES = 2**22
_TASK_BYTES = 2**25

# A quote that is not closed within 16 million characters is treated as a literal character.
_QUOTED_TEXT_PATTERN = r'"[^"]{0,16000000}+'
_FIELD_PATTERN = rf'(?:{_QUOTED_TEXT_PATTERN}")*+[^,\n]*+'
# Like _FIELD_PATTERN, but does not match if more input is needed to tell whether a quote is closed.
_COMPLETE_FIELD_PATTERN = (
    rf'(?:{_QUOTED_TEXT_PATTERN}")*+(?!{_QUOTED_TEXT_PATTERN}\Z)[^,\n]*+'
)
_COMPLETE_LINE_PATTERN = (
    rf'(?:[^"\n]*+\n|{_COMPLETE_FIELD_PATTERN}(?:,{_COMPLETE_FIELD_PATTERN})*+\n)'
)
# A line without quotes is a complete record; otherwise the record includes any line breaks in quoted fields.
_RECORD_PATTERN = (
    rf'(?!\r?\n|\z)(?:[^"\n]++(?!")|{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)'
)
# Group 1 captures the field without its surrounding quotes.
_FIELD_AND_COMMA_PATTERN = r'"?((?<=")(?:[^"]++|"")*+(?=",)|[^,]*+)"?,'


def _strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.rtrim(line, F.lit("\r"))).otherwise(line)


def _split_fields(line: Column) -> Column:
    """Split a line into fields, leaving escaped (doubled) quotes as they are."""
    record = _strip_carriage_return(line)
    extracted_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_AND_COMMA_PATTERN), 1
    )
    return F.when(line.contains('"'), extracted_fields).otherwise(F.split(record, ","))


def get_raw_columns(layout: CsvLayout) -> dict[str, Column]:
    """Map each layout column to its string value in a records DataFrame, or null if the record lacks it."""
    return {
        name: F.expr(f"""replace(get(fields, get(positions, {index})), '""', '"')""")
        for index, name in enumerate(layout.schema.names)
    }


def _with_header(rows: DataFrame, header_line: Column, layout: CsvLayout) -> DataFrame:
    def find_position(aliases: Column) -> Column:
        names = F.transform("header", strip)
        return (
            coalesce_zero(
                F.array_position(names, F.get(F.array_intersect(aliases, names), 0))
            ).cast("int")
            - 1
        )

    header = _split_fields(F.ltrim(header_line, F.lit("\N{BYTE ORDER MARK}")))
    column_aliases = F.lit([list(HEADER_ALIASES[name]) for name in layout.schema.names])
    return rows.select("*", projection_barrier(header=header)).withColumn(
        "positions", F.transform(column_aliases, find_position)
    )


def _with_fields(rows: DataFrame, line_col: str) -> DataFrame:
    record = _strip_carriage_return(F.col(line_col)).alias("record")
    return rows.select(
        "file_path",
        "header",
        "positions",
        record,
        projection_barrier(fields=_split_fields(F.col(line_col))),
    )


def split_records(files: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse rows of ``file_path`` and ``file_bytes`` into a records DataFrame."""
    raw_records = F.regexp_extract_all(
        F.decode("file_bytes", layout.encoding), F.lit(_RECORD_PATTERN), 0
    )
    with_header = _with_header(
        files.select("file_path", projection_barrier(found=raw_records)),
        F.get("found", 0),
        layout,
    )
    lines = with_header.withColumn(
        "line", F.explode_outer(F.slice("found", 2, F.size("found")))
    )
    return _with_fields(lines, "line")


def _split_into_chunks(file: BinaryIO, size: int) -> Iterator[bytes]:
    """Split a file into one or more chunks on record boundaries, repeating the header in each."""
    header, buffer = b"", file.read(size)
    while next_block := file.read(size):
        if not header and (
            header_match := re.match(
                rf"(?:\r?\n)*+{_COMPLETE_LINE_PATTERN}".encode(), buffer
            )
        ):
            header = header_match[0]
            buffer = buffer[header_match.end() :]
        if header and (
            records_match := re.match(f"{_COMPLETE_LINE_PATTERN}++".encode(), buffer)
        ):
            yield header + records_match[0]
            buffer = buffer[records_match.end() :]
        buffer += next_block
    yield header + buffer


def read_file_chunks(tree: FileTree, files: DataFrame) -> DataFrame:
    """Return ``file_path`` and ``file_bytes`` for each chunk of ``files``, a materialized subset of the tree's listing."""
    chunk_bytes = PIECE_BYTES

    def read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = tree.connect()
        for batch in batches:
            for path in batch["file_path"].to_pylist():
                with filesystem.open_input_stream(
                    root + path, compression=None
                ) as file:
                    for chunk in _split_into_chunks(file, chunk_bytes):
                        yield pa.record_batch(
                            {"file_path": [path], "file_bytes": [chunk]}
                        )

    total_bytes = files.agg(coalesce_zero(F.sum("size"))).first()[0]
    num_partitions = max(
        total_bytes // _TASK_BYTES, files.sparkSession.sparkContext.defaultParallelism
    )
    return (
        files.select("file_path")
        .repartition(num_partitions, "file_path")
        .mapInArrow(read_chunks, ARCHIVED_FILE_SCHEMA)
    )
