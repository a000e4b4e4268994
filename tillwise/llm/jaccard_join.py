"""Self-join a corpus on the Jaccard similarity of word shingles, with Bayesian pruning of candidate pairs.

1. A single pass computes a fingerprint and a MinHash signature for each text. Texts are deduplicated by fingerprint.
2. Texts that share an LSH band are co-located in a tile, where their signatures are compared in rounds and a
   pair is pruned as soon as it is too unlikely to reach the threshold.
3. Only texts in a surviving pair are shuffled to that tile, where the pairs are verified on the full shingle sets.

Each pair is assigned to its first matching band, so it is verified and counted once without storing a pair list.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.batches import (
    CHUNK_BYTES,
    batch_udf,
    iter_chunk_slices,
    lengths_to_offsets,
    value_lengths,
)
from tillwise.llm.classes import (
    LINK_SUMMARY_SCHEMA,
    assign_duplicate_clusters,
    broadcast_if_small,
    summarize_links,
)
from tillwise.llm.expressions import unique_column_name
from tillwise.llm.minhash import (
    BANDS_PER_ROUND,
    VALUES_PER_BAND,
    JaccardSettings,
    compute_shingle_sets,
    compute_signatures,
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
from tillwise.operators.frames import alias_columns
from tillwise.sources.storage import checkpoint_as_parquet

SKETCH_TYPE = pa.struct(
    {"fingerprint": pa.binary(), "size": pa.int64(), "signature": pa.binary()}
)
# Target number of shingles per block of a bucket. A fixed per-text overhead also bounds the texts per block.
BLOCK_SHINGLES = 2**20
SHINGLES_PER_TEXT = 256


def _compute_sketches(texts: pa.Array, settings: JaccardSettings) -> pa.Array:
    shingles, counts = compute_shingle_sets(texts, settings.shingle_words)
    shingle_sets = np.split(shingles, lengths_to_offsets(counts)[1:-1])
    fingerprints = pa.array(
        [
            xxhash.xxh3_128_digest(hashes) if len(hashes) else None
            for hashes in shingle_sets
        ],
        pa.binary(),
    )
    signatures = pack_rows(
        compute_signatures(shingles, counts, settings.bands * VALUES_PER_BAND)
    )
    return pa.StructArray.from_arrays(
        [fingerprints, pa.array(counts), signatures], type=SKETCH_TYPE
    )


def prune_candidate_pairs(rows: pa.RecordBatch, required: list[int]) -> Iterator[Pairs]:
    """Yield the pairs assigned to these tiles that have the ``required`` MinHash matches after every round."""
    signatures = unpack_rows(rows["signature"], np.uint16)
    round_slices = [
        np.ascontiguousarray(part)
        for part in np.split(signatures, len(required), axis=1)
    ]
    band_keys = np.ascontiguousarray(signatures.view(np.uint64).T)
    band = rows["band"].to_numpy()
    for left, right in iter_tile_pairs(rows):
        match_counts = np.zeros(len(left), np.int32)
        for round_idx, (round_values, min_matches) in enumerate(
            zip(round_slices, required)
        ):
            for band_idx in range(
                round_idx * BANDS_PER_ROUND, (round_idx + 1) * BANDS_PER_ROUND
            ):
                no_earlier_match = (
                    band_keys[band_idx][left] != band_keys[band_idx][right]
                ) | (band[left] <= band_idx)
                left = left[no_earlier_match]
                right = right[no_earlier_match]
                match_counts = match_counts[no_earlier_match]
            match_counts += np.count_nonzero(
                round_values[left] == round_values[right], axis=1
            )
            is_candidate = match_counts >= min_matches
            left = left[is_candidate]
            right = right[is_candidate]
            match_counts = match_counts[is_candidate]
        yield left, right


def _verify_candidates(
    rows: pa.RecordBatch, required: list[int], settings: JaccardSettings
) -> pa.RecordBatch:
    texts = rows["text"]
    shingle_chunks = [
        compute_shingle_sets(texts[chunk], settings.shingle_words)
        for chunk in iter_chunk_slices(value_lengths(texts), CHUNK_BYTES)
    ]
    hashes, counts = map(np.concatenate, zip(*shingle_chunks))
    encoded = pa.array(hashes).dictionary_encode()
    shingle_sets = np.split(
        encoded.indices.to_numpy().astype(np.intp), lengths_to_offsets(counts)[1:-1]
    )
    in_left_set = np.zeros(len(encoded.dictionary), bool)

    def count_shared_shingles(left_row: int, right_rows: np.ndarray) -> np.ndarray:
        in_left_set[shingle_sets[left_row]] = True
        is_shared = in_left_set[
            np.concatenate(
                [shingle_sets[right_row] for right_row in right_rows.tolist()]
            )
        ]
        in_left_set[shingle_sets[left_row]] = False
        return np.add.reduceat(
            is_shared, lengths_to_offsets(counts[right_rows])[:-1], dtype=np.int32
        )

    def iter_verified_pairs() -> Iterator[Pairs]:
        for left, right in prune_candidate_pairs(rows, required):
            if len(left):
                left_rows, starts = np.unique(left, return_index=True)
                intersection = np.concatenate(
                    list(
                        map(
                            count_shared_shingles,
                            left_rows,
                            np.split(right, starts[1:]),
                        )
                    )
                )
                is_similar = (
                    intersection / (counts[left] + counts[right] - intersection)
                    >= settings.threshold
                )
                yield left[is_similar], right[is_similar]

    return summarize_links(rows, iter_verified_pairs())


def _assign_band_tiles(representatives: DataFrame, num_bands: int) -> DataFrame:
    """Return ``id``, ``band``, ``tile`` and ``side`` for each LSH band that a text shares with other texts."""
    band_bytes = 2 * VALUES_PER_BAND
    band_key = F.col("signature").substr(
        F.col("band") * band_bytes + 1, F.lit(band_bytes)
    )
    banded = representatives.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(num_bands - 1)))
    ).select("id", "size", "band", F.xxhash64("band", band_key).alias("bucket"))
    num_blocks = F.ceil(
        F.sum(F.least(F.col("size") + SHINGLES_PER_TEXT, F.lit(BLOCK_SHINGLES)))
        / BLOCK_SHINGLES
    )
    shared_buckets = (
        banded.groupBy("band", "bucket")
        .agg(
            *alias_columns(
                texts=F.count("*"),
                blocks=num_blocks,
                members=F.bit_xor(F.xxhash64("id")),
            )
        )
        .filter(F.col("texts") > 1)
    )
    # Deduplicate buckets with identical members: only the one in the lowest band can be assigned any pairs.
    distinct_buckets = shared_buckets.groupBy("members", "texts").agg(
        F.min("band").alias("band"),
        F.min_by("bucket", "band").alias("bucket"),
        F.min("blocks").alias("blocks"),
    )
    members = banded.select("id", "bucket").join(
        checkpoint_as_parquet(distinct_buckets.drop("members", "texts"), "buckets"),
        "bucket",
    )
    return assign_tiles(members, F.col("blocks")).select("id", "band", "tile", "side")


def _cluster_documents(documents: DataFrame, settings: JaccardSettings) -> DataFrame:
    texts = documents.filter(F.isnotnull("doc_id")).select(
        F.col("doc_id").cast("long").alias("id"),
        F.xxhash64("text").alias("version"),
        "text",
    )
    sketch_udf = batch_udf(partial(_compute_sketches, settings=settings), SKETCH_TYPE)
    sketches = checkpoint_as_parquet(
        texts.select(
            "id",
            F.struct("version", sketch_udf("text").alias("sketch")).alias("chosen"),
        )
        .groupBy("id")
        .agg(F.count("*").alias("rows"), F.min("chosen").alias("chosen"))
        .select("id", "rows", "chosen.version", "chosen.sketch.*"),
        "sketches",
    )
    representatives = checkpoint_as_parquet(
        sketches.filter(F.isnotnull("fingerprint"))
        .groupBy("fingerprint")
        .agg(
            F.count("*").alias("copies"),
            F.min(F.struct("id", "version", "size", "signature")).alias("first"),
        )
        .select("fingerprint", "copies", "first.*"),
        "representatives",
    )
    values_per_round = BANDS_PER_ROUND * VALUES_PER_BAND
    required = [
        settings.least_agreements(n)
        for n in range(
            values_per_round, settings.bands * VALUES_PER_BAND + 1, values_per_round
        )
    ]

    tile_assignments = _assign_band_tiles(representatives, settings.bands)
    assignment_columns = tile_assignments.columns
    pruned = map_tiles(
        tile_assignments.join(representatives.select("id", "signature"), "id"),
        lambda rows: filter_paired_rows(
            rows, prune_candidate_pairs(rows, required)
        ).select(assignment_columns),
        tile_assignments.schema,
    )
    candidates = checkpoint_as_parquet(
        pruned.groupBy("id")
        .agg(F.collect_list(F.struct("band", "tile", "side")).alias("places"))
        .join(representatives.select("id", "version", "copies", "signature"), "id"),
        "suspects",
    )
    candidate_texts = texts.join(
        broadcast_if_small(candidates.select("id")), "id", "left_semi"
    ).dropDuplicates(["id", "version"])
    tiled = candidates.join(candidate_texts, ["id", "version"]).select(
        "id", "copies", "signature", "text", F.inline("places")
    )
    summaries = map_tiles(
        tiled,
        partial(_verify_candidates, required=required, settings=settings),
        LINK_SUMMARY_SCHEMA,
    )
    return assign_duplicate_clusters(
        sketches, representatives, summaries
    ).withColumnRenamed("id", "doc_id")


def cluster_near_duplicates(
    documents: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Cluster near-duplicates and return one row per ``doc_id`` with ``class_id``, ``n_links`` and ``kept``.

    Documents are linked only if the similarity of their ``text`` is at or above the threshold. ``class_id`` is the
    minimum id in the connected component, and ``kept`` flags that document. ``n_links`` counts the other documents
    linked to this one, including exact duplicates. A text that is null or has no words is never linked. Rows with
    a null id are dropped. Rows with the same id are treated as one document; if their texts differ, the one with
    the smallest hash is used.
    """
    return _cluster_documents(documents, settings).select(
        "doc_id", "class_id", "n_links", "kept"
    )


def drop_near_duplicates(
    documents: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Return one unchanged row per document that ``cluster_near_duplicates`` keeps, plus all rows with a null id."""
    clusters = _cluster_documents(documents, settings).select("doc_id", "rows", "kept")
    duplicates = checkpoint_as_parquet(
        clusters.filter(~F.col("kept") | (F.col("rows") > 1)), "duplicates"
    )
    unaffected_rows = documents.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_id_rows = documents.join(
        broadcast_if_small(duplicates.filter("kept").select("doc_id")),
        "doc_id",
        "left_semi",
    )
    rank_col = unique_column_name(documents, "place")
    ranked = repeated_id_rows.withColumn(
        rank_col,
        F.row_number().over(Window.partitionBy("doc_id").orderBy(F.xxhash64("text"))),
    )
    return (
        documents.limit(0)
        .unionByName(unaffected_rows)
        .unionByName(ranked.filter(F.col(rank_col) == 1).drop(rank_col))
    )
