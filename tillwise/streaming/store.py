"""Versioned incremental tables that apply each batch exactly once.

Duplicates of a line can arrive weeks apart, so no watermark would let Spark evict state. Deduplication
state is therefore stored in Parquet, where a batch reads only the dates it affects.
"""

import json
import uuid
from abc import ABC, abstractmethod
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillwise.operators.frames import create_literal_table
from tillwise.schema import RECEIVED_LINE_SCHEMA
from tillwise.session import small_tasks
from tillwise.sources.storage import Location, escape_glob, resolve_existing_path

# Compaction merges this many directories with the same batch count into one. Both the rewrites per row and
# the directories a reader lists therefore grow only logarithmically with the number of batches.
MERGED_AT_ONCE = 16


@dataclass(frozen=True)
class Subtable:
    """One of the Parquet tables backing an incremental table.

    Rows are partitioned by ``partition_by`` and sorted by ``order``, so lookups on those columns skip most of
    the data. ``combine`` pre-aggregates rows during compaction and must preserve their totals.
    """

    name: str
    order: Sequence[str]
    partition_by: Sequence[str] = ()
    combine: Callable[[DataFrame], DataFrame] = lambda rows: rows


@dataclass(frozen=True)
class Snapshot:
    """The subtables under ``root`` after ``version`` batches. ``folders`` maps subtable to directory to batch count."""

    spark: SparkSession
    root: str
    version: int
    folders: Mapping[str, Mapping[str, int]]

    def read(
        self,
        subtable: Subtable,
        schema: StructType,
        folders: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read ``subtable``, optionally restricted to the given ``folders``."""
        folders = self.folders.get(subtable.name, ()) if folders is None else folders
        if not folders:
            return create_literal_table(self.spark, [], schema.toDDL())
        base_path = f"{self.root}/{subtable.name}"
        paths = [escape_glob(f"{base_path}/{folder}") for folder in folders]
        return (
            self.spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*paths)
            .selectExpr(*schema.names)
        )


class Batch:
    """A single batch attempt. Appended rows are not visible to readers until the whole batch commits."""

    def __init__(self, before: Snapshot):
        self.before = before
        self.folders = {name: dict(folders) for name, folders in before.folders.items()}

    def _write(self, subtable: Subtable, rows: DataFrame) -> str:
        folder = f"batch={self.before.version:09d}-{uuid.uuid4().hex[:12]}"
        sorted_rows = rows.sortWithinPartitions(*subtable.partition_by, *subtable.order)
        writer = sorted_rows.write.partitionBy(*subtable.partition_by)
        writer.parquet(
            f"{self.before.root}/{subtable.name}/{folder}", compression="zstd"
        )
        return folder

    def append(self, subtable: Subtable, rows: DataFrame) -> DataFrame:
        """Append ``rows`` to ``subtable``, compact it if needed, and return the rows read back from storage."""
        new_folder, active_folders, batch_count = (
            self._write(subtable, rows),
            self.folders.setdefault(subtable.name, {}),
            1,
        )
        active_folders[new_folder] = batch_count
        while (
            len(
                to_compact := [
                    folder
                    for folder, count in active_folders.items()
                    if count == batch_count
                ]
            )
            >= MERGED_AT_ONCE
        ):
            compacted = subtable.combine(
                self.before.read(subtable, rows.schema, to_compact)
            )
            batch_count = sum(map(active_folders.pop, to_compact))
            active_folders[
                self._write(
                    subtable,
                    compacted.repartitionByRange(
                        *subtable.partition_by, *subtable.order
                    ),
                )
            ] = batch_count
        return self.before.read(subtable, rows.schema, [new_folder])


class IncrementalTable(ABC):
    """An incrementally updated table stored under ``root``. Supports one writer at a time.

    Each batch writes to its own directories, then commits a versioned manifest that lists all active directories.
    After a restart, a batch with no manifest is reprocessed. Rows are never overwritten or deleted;
    directories not in the latest manifest can be removed manually once no reader needs them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    @abstractmethod
    def update(self, batch: Batch, rows: DataFrame) -> None:
        """Append the changes resulting from ``rows`` to ``batch``."""

    @abstractmethod
    def current(self) -> DataFrame:
        """Return the table as of the latest committed batch."""

    def _version_file(self, version: int) -> Location:
        return Location(self.spark, f"{self.root}/_versions/{version:09d}.json")

    def _claim_file(self, name: str) -> Location:
        """Return the file recording which version the latest attempt at batch ``name`` tried to commit."""
        return Location(self.spark, f"{self.root}/_claims/{quote(name, safe='')}")

    def _is_finished(self, name: str) -> bool:
        claim_file = self._claim_file(name)
        manifest = self._version_file(
            int(claim_file.exists() and claim_file.read_text() or 0)
        )
        return manifest.exists() and json.loads(manifest.read_text())["batch"] == name

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot. Versions are contiguous, so a binary search avoids a directory listing."""
        upper_bound = 1
        while self._version_file(upper_bound).exists():
            upper_bound *= 2
        version = bisect_left(
            range(1, upper_bound),
            True,
            upper_bound // 2,
            key=lambda n: not self._version_file(n).exists(),
        )
        folders = (
            json.loads(self._version_file(version).read_text())["folders"]
            if version
            else {}
        )
        return Snapshot(self.spark, self.root, version, folders)

    def apply(self, name: str, rows: DataFrame) -> None:
        """Process ``rows`` as batch ``name``, unless a batch with that name has already been committed."""
        self._run_once(name, lambda batch: self.update(batch, rows))

    def _run_once(self, name: str, write_batch: Callable[[Batch], None]) -> None:
        if self._is_finished(name):
            return
        batch = Batch(self.snapshot())
        write_batch(batch)
        version = batch.before.version + 1
        self._claim_file(name).write_text(str(version))
        self._version_file(version).publish_text(
            json.dumps({"batch": name, "folders": batch.folders})
        )

    def apply_deliveries(self, input_dir: str) -> None:
        """Process each Parquet subdirectory of raw lines as a batch, in name order, skipping committed ones.

        The task count scales with the size of the delivery, so task size stays bounded.
        """
        base_path = resolve_existing_path(self.spark, input_dir)
        reader = self.spark.read.schema(RECEIVED_LINE_SCHEMA)
        for name in Location(self.spark, input_dir).names("[!_.]*"):
            if not self._is_finished(name):
                rows = reader.parquet(f"{base_path}/{escape_glob(name)}")
                with small_tasks(rows):
                    self.apply(name, rows)

    def follow(
        self,
        stream: DataFrame,
        interval: str | None = None,
        progress: str | None = None,
    ) -> StreamingQuery:
        """Process ``stream`` every ``interval``, or process all available data and stop if no interval is given.

        ``progress`` is the streaming checkpoint location. Batch IDs restart with a new checkpoint,
        so batch names also include the query ID.
        """

        def process_batch(rows: DataFrame, batch_id: int) -> None:
            self.apply(
                f"{self.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}",
                rows,
            )

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
        return writer.option(
            "checkpointLocation", progress or f"{self.root}/_stream"
        ).start()
