"""Path utilities for any file system Spark supports, plus checkpointing and caching of intermediate results."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tillwise.session import is_local


class Location:
    """A path on a Hadoop-compatible file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def folder(self) -> "Location":
        """Return this location if it is a directory, otherwise its parent."""
        is_dir = self._system.getFileStatus(self._path).isDirectory()
        return (
            self if is_dir else Location(self._spark, self._path.getParent().toString())
        )

    def modified_at(self) -> int | None:
        """Return the modification time in epoch milliseconds, or None if the path does not exist."""
        return (
            self._system.getFileStatus(self._path).getModificationTime()
            if self.exists()
            else None
        )

    def names(self, glob: str = "*") -> list[str]:
        """Return the sorted names of the directory's direct children that match ``glob``."""
        if not self.exists():
            return []
        glob_filter = self._spark._jvm.org.apache.hadoop.fs.GlobFilter(glob)
        return sorted(
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path, glob_filter)
        )

    def touch(self) -> None:
        self._system.create(self._path).close()

    def read_text(self) -> str:
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        with closing(self._system.create(self._path)) as stream:
            stream.write(text.encode())

    def publish_text(self, text: str) -> None:
        """Create a new file atomically, so that readers never see a partial write."""
        temp_file = Location(self._spark, f"{self}.{uuid.uuid4().hex}.draft")
        temp_file.write_text(text)
        if self.exists() or not self._system.rename(temp_file._path, self._path):
            raise FileExistsError(f"Another writer has made {self}")


def escape_glob(path: str) -> str:
    """Escape glob characters in ``path``, which Spark's readers would otherwise expand."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def resolve_existing_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` escaped for a Spark reader. Raise ``FileNotFoundError`` if it does not exist."""
    if not Location(spark, path).exists():
        raise FileNotFoundError(f"Input not found: {path}")
    return escape_glob(path)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Without the setting it lies in the session's warehouse, unless that is one machine's disk on a cluster.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        checkpoint_dir = f"{spark.conf.get('spark.sql.warehouse.dir')}/tillwise-scratch"
        if checkpoint_dir.startswith(("file:", "/")) and not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/tillwise/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` in the checkpoint directory, where it survives executor loss."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_as_parquet(frame: DataFrame, prefix: str) -> DataFrame:
    """Checkpoint ``frame`` as Parquet, which enables column pruning and size estimates for join planning."""
    path = new_checkpoint_path(frame.sparkSession, prefix)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(escape_glob(path))


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    if frame.storageLevel != StorageLevel.NONE:
        yield frame
        return
    try:
        yield frame.persist()
    finally:
        frame.unpersist()
