"""Find near-duplicate embeddings with an exact similarity join, using the pigeonhole principle over subspaces.

Unit vectors with cosine similarity c have squared distance 2 - 2c. A random rotation spreads that distance evenly
over the coordinates, which are then split into blocks. Two vectors within the distance threshold must be within a
proportional share of it in at least one block, so running a range join on every block misses no pair.

Each range join uses a grid. Points are replicated to all cells within half the radius, so both points of a close
pair appear in the cell containing their midpoint. To avoid duplicates, a pair is emitted only from that cell, in
the first block where it is close. Candidate generation shuffles only the block's coordinates; full vectors are
sent for verification only to cells where they have a candidate. Coordinates are quantized to integers, with the
radius widened to compensate, so that all tasks apply these rules consistently.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.batches import batch_udf, value_lengths
from tillwise.llm.classes import (
    LINK_SUMMARY_SCHEMA,
    assign_duplicate_clusters,
    broadcast_if_small,
    summarize_links,
)
from tillwise.llm.tiles import (
    Pairs,
    assign_tiles,
    map_tiles,
    pack_rows,
    filter_paired_rows,
    iter_tile_pairs,
    unpack_rows,
)
from tillwise.sources.storage import checkpoint_as_parquet

# The norm of a unit vector after quantization.
QUANTIZATION_SCALE = 2**14
ROTATION_PASSES = 3
COMPONENTS_PER_CHUNK = 2**19


@dataclass(frozen=True)
class PigeonholeSettings:
    """Similarity join settings. ``threshold`` is the minimum cosine similarity; the rest only affect performance.

    ``cell_width`` is a multiple of the radius: narrower cells mean fewer comparisons but more replication of each
    point. Cells with more than ``cell_rows`` points are split across tasks.
    """

    threshold: float = 0.98
    block_dims: int = 8
    cell_width: float = 4.0
    cell_rows: int = 2048

    def radius(self, num_blocks: np.ndarray | int) -> np.ndarray:
        """Return the per-block distance threshold, plus the worst-case quantization error."""
        return (
            QUANTIZATION_SCALE * np.sqrt((2 - 2 * self.threshold) / num_blocks)
            + sqrt(self.block_dims)
            + 1
        )

    def width(self, num_blocks: np.ndarray | int) -> np.ndarray:
        return np.ceil(max(self.cell_width, 1.01) * self.radius(num_blocks)).astype(
            np.int64
        )


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as rows, scaling each by a power of two (lossless) to keep squares in range."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _rotate(vectors: pa.Array, block_dims: int) -> pa.Array:
    """Pad vectors to a multiple of ``block_dims``, then normalize, rotate and quantize them.

    Random sign flips and Hartley transforms avoid the need for an explicit rotation matrix.
    """
    lengths = value_lengths(vectors)
    rotated = []
    for length in np.unique(lengths):
        points = np.pad(
            _to_scaled_matrix(vectors.filter(lengths == length)),
            ((0, 0), (0, -length % block_dims)),
        )
        points /= np.linalg.norm(points, axis=1, keepdims=True)
        for signs in np.random.RandomState(0).choice(
            [-1.0, 1.0], (ROTATION_PASSES, points.shape[1])
        ):
            spectrum = np.fft.fft(points * signs, norm="ortho")
            points = spectrum.real - spectrum.imag
        rotated.append(pack_rows(np.rint(points * QUANTIZATION_SCALE).astype(np.int16)))
    return pa.concat_arrays(rotated).take(
        np.argsort(np.argsort(lengths, kind="stable"))
    )


def _hash_cells(cells: np.ndarray) -> np.ndarray:
    return cells @ (
        np.random.RandomState(1).randint(2**62, size=cells.shape[1], dtype=np.int64) | 1
    )


def _explode_nearby_cells(
    rows: pa.RecordBatch, settings: PigeonholeSettings
) -> pa.RecordBatch:
    """Replicate each row to every ``cell`` within half the radius of its ``point``. Cell 0 is centred on the origin."""
    points = unpack_rows(rows["point"], np.int16)
    num_blocks = rows["blocks"].to_numpy()
    width = settings.width(num_blocks)[:, None]
    cells, offsets = np.divmod(points + width // 2, width)
    boundary_sq_dist = np.minimum(offsets, width - offsets) ** 2
    direction = np.where(2 * offsets < width, -1, 1)
    row_indices = np.arange(len(points))
    sq_dist_budget = (settings.radius(num_blocks) / 2) ** 2
    for axis in range(points.shape[1]):
        remaining_budget = sq_dist_budget - boundary_sq_dist[row_indices, axis]
        crosses_boundary = remaining_budget >= 0
        adjacent_cells = cells[crosses_boundary]
        adjacent_cells[:, axis] += direction[row_indices[crosses_boundary], axis]
        cells = np.concatenate([cells, adjacent_cells])
        row_indices = np.concatenate([row_indices, row_indices[crosses_boundary]])
        sq_dist_budget = np.concatenate(
            [sq_dist_budget, remaining_budget[crosses_boundary]]
        )
    return rows.take(row_indices).append_column("cell", pa.array(_hash_cells(cells)))


def find_close_pairs(
    rows: pa.RecordBatch, settings: PigeonholeSettings
) -> Iterator[Pairs]:
    """Yield the pairs in each tile whose points are within the radius and whose midpoint is in the tile's cell."""
    points = unpack_rows(rows["point"], np.int16).astype(np.int64)
    num_blocks = rows["blocks"].to_numpy()
    sq_radius = (settings.radius(num_blocks) ** 2).astype(np.int64)
    width = settings.width(num_blocks)
    coords_by_axis = np.ascontiguousarray(points.T)
    cell = rows["cell"].to_numpy()
    for left, right in iter_tile_pairs(rows):
        remaining_budget = sq_radius[left]
        for coords in coords_by_axis:
            remaining_budget = remaining_budget - (coords[left] - coords[right]) ** 2
            in_range = np.flatnonzero(remaining_budget >= 0)
            left = left[in_range]
            right = right[in_range]
            remaining_budget = remaining_budget[in_range]
        widths = width[left, None]
        midpoint_in_cell = (
            _hash_cells(
                (points[left] + points[right] + widths // 2 * 2) // (2 * widths)
            )
            == cell[left]
        )
        yield left[midpoint_in_cell], right[midpoint_in_cell]


def _iter_verified_pairs(
    rows: pa.RecordBatch, settings: PigeonholeSettings
) -> Iterator[Pairs]:
    """Yield candidate pairs that meet the cosine similarity threshold, skipping those found in an earlier block."""
    rotated = (
        unpack_rows(rows["rotated"], np.int16)
        .astype(np.int64)
        .reshape(rows.num_rows, -1, settings.block_dims)
    )
    sq_radius = int(settings.radius(rotated.shape[1]) ** 2)
    block = rows["block"].to_numpy()
    vectors = _to_scaled_matrix(rows["vector"])
    sq_norms = np.einsum("ij,ij->i", vectors, vectors)
    for left, right in find_close_pairs(rows, settings):
        for earlier_block in range(block.max()):
            diff = rotated[left, earlier_block] - rotated[right, earlier_block]
            is_new_pair = (np.einsum("ij,ij->i", diff, diff) > sq_radius) | (
                block[left] <= earlier_block
            )
            left = left[is_new_pair]
            right = right[is_new_pair]
        num_chunks = 1 + len(left) * vectors.shape[1] // COMPONENTS_PER_CHUNK
        for left_chunk, right_chunk in zip(
            np.array_split(left, num_chunks), np.array_split(right, num_chunks)
        ):
            cosine = np.einsum(
                "ij,ij->i", vectors[left_chunk], vectors[right_chunk]
            ) / np.sqrt(sq_norms[left_chunk] * sq_norms[right_chunk])
            yield left_chunk[cosine >= settings.threshold], right_chunk[
                cosine >= settings.threshold
            ]


def _verify_candidates(
    rows: pa.RecordBatch, settings: PigeonholeSettings
) -> pa.RecordBatch:
    lengths = value_lengths(rows["vector"])
    batches_by_length = [
        rows.filter(lengths == length) for length in np.unique(lengths)
    ]
    return pa.concat_batches(
        [
            summarize_links(batch, _iter_verified_pairs(batch, settings))
            for batch in batches_by_length
        ]
    )


def _fingerprint() -> Column:
    """Return a 128-bit hash of the label and vector, or null if the vector cannot be compared."""
    is_finite = F.forall(
        "vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    is_valid = F.isnotnull("label") & is_finite & F.exists("vector", lambda x: x != 0)
    return F.when(
        is_valid,
        F.struct(
            *(F.xxhash64(F.lit(salt), "label", "vector").alias(salt) for salt in "ab")
        ),
    )


def _block_columns(settings: PigeonholeSettings) -> list[Column]:
    """Return the ``point`` column (the slice of ``rotated`` for ``block``) and the ``blocks`` count column."""
    point_bytes = 2 * settings.block_dims
    return [
        F.col("rotated")
        .substr(F.col("block") * point_bytes + 1, F.lit(point_bytes))
        .alias("point"),
        (F.length("rotated") / point_bytes).cast("int").alias("blocks"),
    ]


def _find_candidate_tiles(
    representatives: DataFrame, settings: PigeonholeSettings
) -> DataFrame:
    """Return ``id``, ``block``, ``cell``, ``tile`` and ``side`` for each tile where a vector has a range join match."""
    point, num_blocks = _block_columns(settings)
    points = representatives.withColumn(
        "block", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    ).select("id", "space", "block", point, num_blocks)

    def explode_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (
            _explode_nearby_cells(rows, settings) for rows in batches if rows.num_rows
        )

    cell_points = points.mapInArrow(
        explode_cells, f"{points.schema.toDDL()}, cell long"
    ).withColumn("bucket", F.xxhash64("space", "block", "cell"))
    num_parts = F.ceil(F.count("*") / settings.cell_rows).alias("parts")
    skewed_cells = checkpoint_as_parquet(
        cell_points.groupBy("bucket").agg(num_parts).filter(F.col("parts") > 1),
        "crowded-cells",
    )
    tiled = assign_tiles(
        cell_points.join(broadcast_if_small(skewed_cells), "bucket", "left"),
        F.coalesce("parts", F.lit(1)),
    )
    output_cols = ["id", "block", "cell", "tile", "side"]
    return map_tiles(
        tiled.select(*output_cols, "point", "blocks"),
        lambda rows: filter_paired_rows(rows, find_close_pairs(rows, settings)).select(
            output_cols
        ),
        tiled.select(output_cols).schema,
    )


def cluster_duplicate_embeddings(
    embeddings: DataFrame, settings: PigeonholeSettings = PigeonholeSettings()
) -> DataFrame:
    """Return one row per ``vec_id`` with ``n_links``, ``component_id`` (the minimum reachable id) and ``kept``.

    Two rows are linked if they have the same ``label``, the same ``embedding`` length, and a double-precision
    cosine similarity of at least the threshold. Rows with a null label are never linked, nor are vectors that are
    null, empty or all zero, or that contain a null or non-finite component. Rows with a null id are dropped. Rows
    that share an id are deduplicated; if they differ, the valid one with the highest hash is used.
    """
    vectors = (
        embeddings.filter(F.isnotnull("vec_id"))
        .select(
            F.col("vec_id").cast("long").alias("id"),
            "label",
            F.col("embedding").alias("vector"),
        )
        .withColumn("fingerprint", _fingerprint())
    )
    items = checkpoint_as_parquet(
        vectors.groupBy("id").agg(F.max("fingerprint").alias("fingerprint")),
        "vector-fingerprints",
    )
    fingerprint_counts = (
        items.dropna()
        .groupBy("fingerprint")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    )
    rotate_udf = batch_udf(
        partial(_rotate, block_dims=settings.block_dims),
        pa.binary(),
        COMPONENTS_PER_CHUNK,
    )
    representatives = checkpoint_as_parquet(
        fingerprint_counts.join(
            vectors.drop("id").dropDuplicates(["fingerprint"]), "fingerprint"
        ).withColumns(
            {
                "space": F.xxhash64("label", F.size("vector")),
                "rotated": rotate_udf("vector"),
            }
        ),
        "representatives",
    )
    candidates = (
        _find_candidate_tiles(representatives, settings)
        .join(representatives.select("id", "copies", "vector", "rotated"), "id")
        .select("*", *_block_columns(settings))
    )
    link_summaries = map_tiles(
        candidates, partial(_verify_candidates, settings=settings), LINK_SUMMARY_SCHEMA
    )
    clusters = assign_duplicate_clusters(items, representatives, link_summaries)
    return clusters.selectExpr(
        "id AS vec_id", "n_links", "class_id AS component_id", "kept"
    )
