"""SparkSession setup for the CLI, task sizing and concurrent execution of actions."""

import math
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MAX_CONCURRENT_ACTIONS = 8
# An invoice line takes about 10 bytes in Parquet and 200 in memory, so a default 128 MB split expands to gigabytes.
SMALL_SPLIT_BYTES = 16 * 2**20
# A shuffled line takes about 60 bytes, so this much Parquet stays well below Spark's 64 MB target partition size.
INPUT_BYTES_PER_PARTITION = 4 * 2**20

_SPLIT_SIZE_CONF_KEY = "spark.sql.files.maxPartitionBytes"
# The second key overrides the first when set.
_PARTITION_CONF_KEYS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)


def session_builder(app_name: str = "tillwise") -> SparkSession.Builder:
    """Return a SparkSession builder tuned for the jobs. None of the settings affect results."""
    return SparkSession.builder.appName(app_name).config(
        map={
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
        }
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Cap the input split size at ``SMALL_SPLIT_BYTES`` for actions inside the ``with`` block.

    Use this for steps that hold a whole split in memory to group or sort it, so more input adds tasks instead of
    enlarging them. Parquet row groups are never split, and a smaller session setting is left unchanged.
    """
    original_split_size = spark.conf.get(_SPLIT_SIZE_CONF_KEY)
    if (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            original_split_size
        )
        <= SMALL_SPLIT_BYTES
    ):
        yield
        return
    spark.conf.set(_SPLIT_SIZE_CONF_KEY, SMALL_SPLIT_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_SPLIT_SIZE_CONF_KEY, original_split_size)


def _estimate_input_bytes(df: DataFrame) -> int:
    """Sum the sizes of the source tables ``df`` reads. Other inputs are skipped, as Spark often overestimates them."""
    default_size = (
        df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    tables = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    )
    return sum(
        size for table in tables if (size := table.stats().sizeInBytes()) < default_size
    )


@contextmanager
def small_tasks(lines: DataFrame) -> Iterator[None]:
    """Apply ``small_splits`` and scale the shuffle partition count to the input size of ``lines``.

    Spark coalesces an aggregation's small partitions but never splits large ones, so with a fixed partition count
    each post-shuffle task grows with the input. A larger session setting is left unchanged.
    """
    conf = lines.sparkSession.conf
    min_partitions = math.ceil(_estimate_input_bytes(lines) / INPUT_BYTES_PER_PARTITION)
    original_settings = {
        key: value
        for key in _PARTITION_CONF_KEYS
        if (value := conf.get(key)) and int(value) < min_partitions
    }
    try:
        for key in original_settings:
            conf.set(key, min_partitions)
        with small_splits(lines.sparkSession):
            yield
    finally:
        for key, value in original_settings.items():
            conf.set(key, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run Spark actions concurrently in the caller's job group and return their results."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
