"""Encode and decode texts in batches, without a shuffle.

No piece spans two words, so only the distinct words of a batch are concatenated, indexed and segmented. BPE
models produce the same ids as the SentencePiece library; unigram models produce a highest-scoring segmentation.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.batches import (
    batch_udf,
    iter_chunk_slices,
    to_code_points,
    lengths_to_offsets,
    value_lengths,
)
from tillwise.llm.expressions import expand_struct
from tillwise.llm.pieces.lattice import segment
from tillwise.llm.pieces.model import SPACE_MARK, PieceModel

IDS_TYPE = pa.list_(pa.int32())
ENCODING_TYPE = pa.struct(
    {"ids": IDS_TYPE, "n_tokens": pa.int64(), "round_trip": pa.bool_()}
)
# Larger batches benefit more from word deduplication, while smaller indexes are faster to search.
BATCH_BYTES = 2**23
INDEX_BYTES = 2**18
IDS_PER_CHUNK = 2**18


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words with their leading spaces (zero-copy) and the index of each text's first word."""
    text_offsets = lengths_to_offsets(value_lengths(texts))
    data = texts.buffers()[2]
    is_space = np.frombuffer(data, np.uint8, text_offsets[-1]) == ord(" ")
    is_word_start = np.zeros(len(is_space) + 1, bool)
    is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
    is_word_start[text_offsets] = True
    word_offsets = np.flatnonzero(is_word_start).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), data
    ), np.searchsorted(word_offsets, text_offsets)


def _encode_words(words: pa.Array, model: PieceModel) -> pa.Array:
    code_points, lengths = to_code_points(words)
    pieces, last_char_idx = segment(code_points, lengths, model)
    is_unknown = pieces == model.unknown_id
    fallback_bytes = [
        chr(code_point).encode()
        for code_point in code_points[last_char_idx[is_unknown]].tolist()
    ]
    n_ids = np.ones(len(pieces), np.int64)
    n_ids[is_unknown] = list(map(len, fallback_bytes))
    ids = np.repeat(pieces, n_ids)
    ids[ids == model.unknown_id] = model.byte_ids[
        np.frombuffer(b"".join(fallback_bytes), np.uint8)
    ]
    offsets = lengths_to_offsets(n_ids)[
        np.searchsorted(last_char_idx, lengths_to_offsets(lengths))
    ]
    return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)


def encode_batch(texts: pa.Array, model: PieceModel) -> pa.Array:
    """Return the token ids of each text, or an empty list for a null or empty text."""
    normalized = pc.replace_substring(texts.fill_null(""), SPACE_MARK, " ")
    prefix = pc.if_else(pc.equal(normalized, ""), "", " " if model.adds_space else "")
    words, first_word_idx = _split_words(
        pc.binary_join_element_wise(prefix, normalized, "")
    )
    dict_encoded = words.dictionary_encode()
    distinct_words = dict_encoded.dictionary
    id_chunks = [
        _encode_words(distinct_words[chunk], model)
        for chunk in iter_chunk_slices(value_lengths(distinct_words), INDEX_BYTES)
    ]
    ids_by_word = pa.concat_arrays(id_chunks or [pa.array([], IDS_TYPE)]).take(
        dict_encoded.indices
    )
    return pa.ListArray.from_arrays(
        ids_by_word.offsets.take(first_word_idx), ids_by_word.values
    )


def _decode_batch(ids: pa.Array, surfaces: pa.Array, model: PieceModel) -> pa.Array:
    """Decode each list of token ids to bytes."""
    flat_ids = ids.flatten().fill_null(model.unknown_id).to_numpy()
    valid_ids = np.where(
        (flat_ids >= 0) & (flat_ids < len(surfaces)), flat_ids, model.unknown_id
    )
    piece_bytes = pa.ListArray.from_arrays(
        lengths_to_offsets(value_lengths(ids)).astype(np.int32),
        surfaces.take(valid_ids),
    )
    joined = pc.binary_join(piece_bytes, b"")
    if not model.adds_space:
        return joined
    return pc.if_else(
        pc.starts_with(joined, " "), pc.binary_replace_slice(joined, 0, 1, ""), joined
    )


def _encode_and_check(texts: pa.Array, model: PieceModel) -> pa.Array:
    ids = encode_batch(texts, model)
    surfaces = pa.array(model.surfaces)
    original_bytes = texts.fill_null("").cast(pa.binary())
    counts = value_lengths(ids)
    round_trip_flags = [
        pc.equal(_decode_batch(ids[chunk], surfaces, model), original_bytes[chunk])
        for chunk in iter_chunk_slices(counts, IDS_PER_CHUNK)
    ]
    return pa.StructArray.from_arrays(
        [ids, pa.array(counts, pa.int64()), pa.concat_arrays(round_trip_flags)],
        type=ENCODING_TYPE,
    )


def encode_pieces(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize each full ``text``, adding ``ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode to it).

    Each row is encoded independently; a null text is treated as empty and has no ids. Out-of-vocabulary characters
    fall back to their UTF-8 bytes. The round trip fails only for texts containing SentencePiece's whitespace
    marker, U+2581, which is read as a space. Ties between unigram paths are broken by the longer last piece.
    """
    return expand_struct(
        documents,
        batch_udf(partial(_encode_and_check, model=model), ENCODING_TYPE, BATCH_BYTES)(
            "text"
        ),
    )


def decode_pieces(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column.

    A null or empty list decodes to an empty string. Control pieces are omitted, null and out-of-range ids decode
    to the unknown piece's surface form, and invalid UTF-8 is replaced with U+FFFD.
    """

    def decode(ids: pa.Array) -> pa.Array:
        decoded_bytes = _decode_batch(ids, pa.array(model.surfaces), model).to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in decoded_bytes], pa.string()
        )

    return expand_struct(
        encoded_df,
        F.struct(batch_udf(decode, pa.string(), IDS_PER_CHUNK)("ids").alias("text")),
    )
