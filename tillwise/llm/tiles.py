"""Compare bucket members pairwise within tasks, with bounded memory and without materialising pairs as rows.

A bucket too large for one task is hash-partitioned into blocks, and each pair of blocks forms a tile. Members are
identified by ``id``. A member's ``side`` is 0 if the tile compares a block with itself, and otherwise -1 or 1.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.batches import iter_chunk_slices, expand_ranges, release_memory

PAIRS_PER_CHUNK = 2**17
ROWS_PER_CHUNK = 2**11

Pairs = tuple[np.ndarray, np.ndarray]


def assign_tiles(members: DataFrame, n_blocks: Column) -> DataFrame:
    """Add ``tile`` and ``side`` to rows of ``bucket`` and ``id``, replicating each row once per block in its bucket."""
    own_block = F.pmod(F.xxhash64("bucket", "id"), n_blocks)
    other_block = F.col("other_block")
    return (
        members.withColumn("other_block", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .withColumn(
            "tile",
            F.xxhash64(
                "bucket",
                F.least(own_block, other_block),
                F.greatest(own_block, other_block),
            ),
        )
        .withColumn("side", F.signum(own_block - other_block).cast("byte"))
        .drop("other_block")
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch a stream sorted by tile into small batches that end on tile boundaries."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_PER_CHUNK):
            chunk = batch.slice(start, ROWS_PER_CHUNK)
            tiles = chunk["tile"].to_numpy()
            last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
            if last_tile_start or (
                pending and pending[0]["tile"][0].as_py() != tiles[-1]
            ):
                yield pa.concat_batches([*pending, chunk.slice(0, last_tile_start)])
                pending = []
            pending.append(chunk.slice(last_tile_start))
    if pending:
        yield pa.concat_batches(pending)


def map_tiles(
    tiled_df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema
) -> DataFrame:
    """Apply ``func`` to batches of complete tiles. Most tiles are tiny, so each call processes many."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from map(func, _rebatch_by_tile(batches))
        release_memory()

    return (
        tiled_df.repartition("tile")
        .sortWithinPartitions("tile", "side")
        .mapInArrow(process_partition, schema)
    )


def iter_tile_pairs(batch: pa.RecordBatch) -> Iterator[Pairs]:
    """Yield the row index pairs to compare within each tile, in bounded chunks sorted by the left index."""
    tile = batch["tile"].to_numpy()
    side = batch["side"].to_numpy()
    sort_key = 3 * np.cumsum(np.diff(tile, prepend=tile[:1]) != 0) + side
    row_indices = np.arange(len(tile))
    right_starts = np.where(
        side == 0, row_indices + 1, np.searchsorted(sort_key, sort_key, "right")
    )
    pair_counts = np.searchsorted(tile, tile, "right") - right_starts
    for chunk in iter_chunk_slices(pair_counts, PAIRS_PER_CHUNK):
        yield np.repeat(row_indices[chunk], pair_counts[chunk]), expand_ranges(
            right_starts[chunk], pair_counts[chunk]
        )


def filter_paired_rows(batch: pa.RecordBatch, pairs: Iterator[Pairs]) -> pa.RecordBatch:
    """Return the rows that appear in at least one of ``pairs``."""
    is_paired = np.zeros(batch.num_rows, bool)
    for left, right in pairs:
        is_paired[left] = is_paired[right] = True
    return batch.filter(is_paired)


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Serialise each matrix row as a binary value, which Spark transfers much faster than an array."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    ).cast(pa.binary())


def unpack_rows(packed: pa.Array, dtype: type) -> np.ndarray:
    """Deserialise the output of ``pack_rows`` into a matrix. Requires at least one row."""
    return np.frombuffer(
        b"".join(packed.to_numpy(zero_copy_only=False)), dtype
    ).reshape(len(packed), -1)
