"""Segment words in bulk: index their concatenated text, look up every piece, and relax the lattice edges in order."""

from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillwise.llm.batches import expand_ranges, lengths_to_offsets
from tillwise.llm.pieces.model import END, STRANGER, PieceModel, to_sort_keys

SYMBOLS_PER_KEY = 4


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array of 16-bit ``symbols`` by prefix doubling, sorted on at least ``depth`` leading symbols."""
    windows = sliding_window_view(
        np.pad(symbols, (0, SYMBOLS_PER_KEY - 1)), SYMBOLS_PER_KEY
    )
    keys = to_sort_keys(windows).view(">u8").astype(np.uint64)
    suffix_array = np.argsort(keys)
    sorted_depth = SYMBOLS_PER_KEY
    while sorted_depth < depth:
        ranks = np.zeros(len(symbols) + sorted_depth, np.int64)
        ranks[suffix_array] = 1 + lengths_to_offsets(np.diff(keys[suffix_array]) != 0)
        keys = ranks[: len(symbols)] << 32 | ranks[sorted_depth:]
        suffix_array = np.argsort(keys)
        sorted_depth = 2 * sorted_depth
    return suffix_array


def find_edges(symbols: np.ndarray, model: PieceModel) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and id of every piece occurrence. Out-of-vocabulary characters map to the unknown piece."""
    suffix_array = build_suffix_array(symbols, model.longest)
    suffixes = to_sort_keys(
        sliding_window_view(
            np.pad(symbols, (0, model.longest)).astype(">u2"), model.longest
        )[suffix_array]
    )
    first_match = np.searchsorted(suffixes, model.first_keys, "left")
    match_counts = np.searchsorted(suffixes, model.last_keys, "right") - first_match
    oov_positions = np.flatnonzero(symbols == STRANGER)
    starts = np.concatenate(
        [suffix_array[expand_ranges(first_match, match_counts)], oov_positions]
    )
    return starts, np.repeat(
        np.append(model.matchable, model.unknown_id),
        np.append(match_counts, len(oov_positions)),
    )


def _relax_edges(
    starts: np.ndarray,
    pieces: np.ndarray,
    offset_in_word: np.ndarray,
    model: PieceModel,
) -> np.ndarray:
    """Return, for each position, the last piece on the best path from the start of its word.

    Edges are sorted by their start offset within the word, and edges at the same offset are relaxed for all words
    in one vectorized step. This is safe because no two of them end at the same position.
    """
    edge_offsets = offset_in_word.astype(np.min_scalar_type(offset_in_word.max()))[
        starts
    ]
    order = np.argsort(edge_offsets, kind="stable")
    starts, pieces = starts[order], pieces[order]
    ends = starts + model.lengths[pieces]
    last_piece = np.full(len(offset_in_word), model.unknown_id, np.int32)
    best_score = np.where(offset_in_word == 0, 0.0, -np.inf)
    for low, high in pairwise(lengths_to_offsets(np.bincount(edge_offsets)).tolist()):
        start = starts[low:high]
        piece = pieces[low:high]
        end = ends[low:high]
        if model.merge_order:
            accepted = np.flatnonzero(
                model.merge_order.may_follow(last_piece[start], piece)
            )
        else:
            score = best_score[start] + model.scores[piece]
            accepted = np.flatnonzero(score > best_score[end])
            best_score[end[accepted]] = score[accepted]
        last_piece[end[accepted]] = piece[accepted]
    return last_piece


def segment(
    code_points: np.ndarray, lengths: np.ndarray, model: PieceModel
) -> tuple[np.ndarray, np.ndarray]:
    """Segment concatenated non-empty words, returning the piece ids and each piece's last index in ``code_points``."""
    word_ends = lengths_to_offsets(lengths + 1)[1:] - 1
    symbols = np.insert(
        model.symbol_of[np.minimum(code_points, len(model.symbol_of) - 1)],
        np.cumsum(lengths),
        END,
    )
    offset_in_word = expand_ranges(np.zeros_like(lengths), lengths + 1)
    last_piece = _relax_edges(*find_edges(symbols, model), offset_in_word, model)
    on_path = np.zeros(len(symbols), bool)
    positions = word_ends
    while len(positions):
        on_path[positions] = True
        positions = positions - model.lengths[last_piece[positions]]
        positions = positions[offset_in_word[positions] > 0]
    return last_piece[on_path], np.flatnonzero(on_path[offset_in_word > 0])
