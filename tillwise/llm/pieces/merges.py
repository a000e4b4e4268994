"""Check which pieces of a BPE vocabulary can be adjacent in a valid encoding.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is the encoding of its own
text (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). BPE can therefore be computed as a path
through the same lattice as a unigram model, with this check replacing the score comparison.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np

NO_MERGE = -np.inf
MEMO_BITS = 21


def _iter_merge_states(
    text: str, piece_ids: dict[str, int], scores: list[float]
) -> Iterator[tuple[int, int, float]]:
    """Yield the first piece, last piece and next merge score at each step of BPE-encoding ``text``."""
    parts = list(text)
    while True:
        merges = [
            (scores[piece_ids[a + b]], -idx)
            for idx, (a, b) in enumerate(zip(parts, parts[1:]))
            if a + b in piece_ids
        ]
        score, neg_idx = max(merges, default=(NO_MERGE, 0))
        yield piece_ids[parts[0]], piece_ids[parts[-1]], score
        if not merges:
            return
        parts[-neg_idx : 2 - neg_idx] = [parts[-neg_idx] + parts[1 - neg_idx]]


class MergeOrder:
    """The sequence of merges that builds each piece. Ids that match no text, such as the unknown piece, never merge."""

    def __init__(self, texts: dict[int, str], scores: np.ndarray):
        piece_ids = {text: piece for piece, text in texts.items()}
        score_list = scores.tolist()
        self._size = len(scores)
        histories = [
            (
                list(_iter_merge_states(texts[piece], piece_ids, score_list))
                if piece in texts
                else [(piece, piece, NO_MERGE)]
            )
            for piece in range(self._size)
        ]
        self._buildable = np.array(
            [history[-1][0] == piece for piece, history in enumerate(histories)]
        )
        self._first_state = np.cumsum([0, *map(len, histories)])
        self._head, self._tail, self._next_score = map(
            np.array, zip(*(state for h in histories for state in h))
        )
        merge_rules = sorted(
            (
                piece_ids[text[:split_idx]] * self._size + piece_ids[text[split_idx:]],
                score_list[piece],
            )
            for text, piece in piece_ids.items()
            for split_idx in range(1, len(text))
            if text[:split_idx] in piece_ids and text[split_idx:] in piece_ids
        )
        self._join_keys, self._join_scores = map(
            np.array, zip(*merge_rules, (self._size**2, NO_MERGE))
        )

    @cached_property
    def _memo(self) -> np.ndarray:
        """Fixed-size cache of recent results. Each entry is twice the pair's key, plus one if the pair is valid."""
        return np.full(2**MEMO_BITS, -2, np.int64)

    def may_follow(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return, for each pair of pieces, whether BPE encodes their concatenated text as exactly that pair."""
        keys = left_ids.astype(np.int64) * self._size + right_ids
        slots = (keys * 0x9E3779B1 >> 16) & (2**MEMO_BITS - 1)
        entries = self._memo[slots]
        misses = np.flatnonzero(entries >> 1 != keys)
        if len(misses):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            entries[misses] = self._memo[slots[misses]] = (
                2 * new_keys + self._replay(*np.divmod(new_keys, self._size))
            )[inverse]
        return (entries & 1).astype(bool)

    def _replay(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges, highest score then leftmost first, rejecting pairs that merge across the boundary."""
        is_valid = self._buildable[right_ids]
        pair_idx = np.arange(len(left_ids))
        left_state = self._first_state[left_ids]
        right_state = self._first_state[right_ids]
        while len(pair_idx):
            keys = self._tail[left_state] * self._size + self._head[right_state]
            rule_idx = np.searchsorted(self._join_keys, keys)
            boundary_score = np.where(
                self._join_keys[rule_idx] == keys, self._join_scores[rule_idx], NO_MERGE
            )
            left_score = self._next_score[left_state]
            right_score = self._next_score[right_state]
            crosses_boundary = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            is_valid[pair_idx[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(left_score, right_score) > NO_MERGE
            )
            left_first = left_score >= right_score
            pair_idx = pair_idx[is_active]
            left_state = (left_state + left_first)[is_active]
            right_state = (right_state + ~left_first)[is_active]
        return is_valid
