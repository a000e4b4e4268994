"""List and open the files in a directory tree on the executors.

Spark's built-in readers skip files and directories whose names start with ``_`` or ``.``, even when passed
explicitly, and they hold all paths on the driver. Exports can have arbitrary names, so this module uses PyArrow's
file systems instead, which support local disks, HDFS, S3, GCS and Azure.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tillwise.sources.storage import Location

_LISTING_ARROW_SCHEMA = pa.schema({"file_path": pa.string(), "size": pa.int64()})
_LISTING_DDL = "file_path string, size long"


@dataclass(frozen=True)
class FileTree:
    """All files under the directory ``uri``, or the single file ``only``. Paths are relative to the directory."""

    uri: str
    only: str | None = None

    @classmethod
    def at(cls, spark: SparkSession, source: str) -> "FileTree":
        """Create a tree for a directory or a single file. Raise ``FileNotFoundError`` if it does not exist."""
        location = Location(spark, source)
        if not location.exists():
            raise FileNotFoundError(f"Input not found: {source}")
        folder = str(location.folder())
        return cls(folder, str(location).removeprefix(folder).lstrip("/") or None)

    def connect(self) -> tuple[fs.FileSystem, str]:
        """Return the file system and the root prefix for relative paths."""
        filesystem, root = fs.FileSystem.from_uri(
            quote(re.sub("^s3[an]:", "s3:", self.uri), safe=":/@")
        )
        return filesystem, f"{root.rstrip('/')}/"

    def _expand(
        self, batches: Iterator[pa.RecordBatch], descend: bool
    ) -> Iterator[pa.RecordBatch]:
        """Replace each directory (an entry with a null size) with its contents, recursively if ``descend``."""
        filesystem, root = self.connect()
        for batch in batches:
            yield batch.drop_null().cast(_LISTING_ARROW_SCHEMA)
            pending_dirs = batch.filter(batch["size"].is_null())[
                "file_path"
            ].to_pylist()
            while pending_dirs:
                selector = fs.FileSelector((root + pending_dirs.pop()).rstrip("/"))
                target = [root + self.only] if self.only else selector
                entries = {
                    info.path.removeprefix(root): info.size
                    for info in filesystem.get_file_info(target)
                }
                entry_batch = pa.record_batch(
                    [list(entries), list(entries.values())], _LISTING_ARROW_SCHEMA
                )
                yield entry_batch.drop_null() if descend else entry_batch
                pending_dirs += [
                    path for path, size in entries.items() if descend and size is None
                ]

    def listing(self, triggers: DataFrame) -> DataFrame:
        """List ``file_path`` and ``size`` for every file, once per row of ``triggers``, which may be a stream.

        A single task lists the root directory, then its subdirectories are listed in parallel.
        """
        root_entries = triggers.selectExpr(
            "'' AS file_path", "CAST(NULL AS BIGINT) AS size"
        )
        top_level_entries = root_entries.mapInArrow(
            partial(self._expand, descend=False), _LISTING_DDL
        ).repartition(
            triggers.sparkSession.sparkContext.defaultParallelism, "file_path"
        )
        return top_level_entries.mapInArrow(
            partial(self._expand, descend=True), _LISTING_DDL
        )
