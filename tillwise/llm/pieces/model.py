"""Load a SentencePiece model file into the NumPy arrays used for piece matching."""

from dataclasses import dataclass
from pathlib import Path

import numpy as np
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tillwise.llm.pieces.merges import MergeOrder

SPACE_MARK = "▁"
# Symbol IDs start at 2 in code point order. 0 marks the end of a word and 1 an out-of-vocabulary character.
END = 0
STRANGER = 1
FIRST_SYMBOL = 2
AFTER_ALL_SYMBOLS = 2**16 - 1


def to_sort_keys(symbols: np.ndarray) -> np.ndarray:
    """Encode each row of symbols as a byte string that preserves lexicographic order."""
    return np.ascontiguousarray(symbols, ">u2").view(f"S{2 * symbols.shape[1]}").ravel()


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary of a BPE or unigram model, with the whitespace marker in each piece replaced by a space."""

    # Indexed by code point; the last entry covers all higher code points.
    symbol_of: np.ndarray
    # IDs of the pieces that can match text, and the min and max sort key of a suffix starting with each piece.
    matchable: np.ndarray
    first_keys: np.ndarray
    last_keys: np.ndarray
    # Indexed by piece ID.
    lengths: np.ndarray
    scores: np.ndarray
    surfaces: list[bytes]
    unknown_id: int
    byte_ids: np.ndarray
    adds_space: bool
    # None for a unigram model.
    merge_order: MergeOrder | None

    @property
    def longest(self) -> int:
        return int(self.lengths.max())


def load_piece_model(path: str) -> PieceModel:
    """Load a local ``.model`` file. The model is serialized with the tasks, so executors do not need the file."""
    return build_piece_model(ModelProto.FromString(Path(path).read_bytes()))


def build_piece_model(proto: ModelProto) -> PieceModel:
    """Build a ``PieceModel``. Raises ``ValueError`` if the model alters or drops text, or its pieces span words."""
    piece_type = ModelProto.SentencePiece
    text_by_id = {
        i: p.piece.replace(SPACE_MARK, " ")
        for i, p in enumerate(proto.pieces)
        if p.type == piece_type.NORMAL
    }
    _validate_lossless(proto, set(text_by_id.values()))
    alphabet = sorted(ord(text) for text in text_by_id.values() if len(text) == 1)
    symbol_lookup = np.full(alphabet[-1] + 2, STRANGER, np.uint16)
    symbol_lookup[alphabet] = FIRST_SYMBOL + np.arange(len(alphabet))
    matchable_ids = sorted(text_by_id, key=text_by_id.get)
    piece_symbols = np.full(
        (len(text_by_id), max(map(len, text_by_id.values()))), END, np.uint16
    )
    for row, piece_id in zip(piece_symbols, matchable_ids):
        row[: len(text_by_id[piece_id])] = symbol_lookup[
            list(map(ord, text_by_id[piece_id]))
        ]

    bytes_by_id = {
        i: int(p.piece[1:-1], 16)
        for i, p in enumerate(proto.pieces)
        if p.type == piece_type.BYTE
    }
    unknown_id = proto.trainer_spec.unk_id
    surfaces = {i: text.encode() for i, text in text_by_id.items()} | {
        i: bytes([b]) for i, b in bytes_by_id.items()
    }
    surfaces[unknown_id] = proto.trainer_spec.unk_surface.encode()
    scores = np.array([piece.score for piece in proto.pieces])
    return PieceModel(
        symbol_of=symbol_lookup,
        matchable=np.array(matchable_ids, np.int32),
        first_keys=to_sort_keys(piece_symbols),
        last_keys=to_sort_keys(
            np.where(piece_symbols == END, AFTER_ALL_SYMBOLS, piece_symbols)
        ),
        lengths=np.array(
            [len(text_by_id.get(i, "?")) for i in range(len(scores))], np.int32
        ),
        scores=scores,
        surfaces=[surfaces.get(i, b"") for i in range(len(scores))],
        unknown_id=unknown_id,
        byte_ids=np.array(sorted(bytes_by_id, key=bytes_by_id.get), np.int32),
        adds_space=proto.normalizer_spec.add_dummy_prefix,
        merge_order=(
            MergeOrder(text_by_id, scores)
            if proto.trainer_spec.model_type == TrainerSpec.BPE
            else None
        ),
    )


def _validate_lossless(proto: ModelProto, pieces: set[str]) -> None:
    trainer = proto.trainer_spec
    normalizer = proto.normalizer_spec
    piece_type = ModelProto.SentencePiece
    checks = {
        "is neither BPE nor unigram": trainer.model_type
        not in (TrainerSpec.BPE, TrainerSpec.UNIGRAM),
        "has no byte fallback": not trainer.byte_fallback,
        "rewrites characters": normalizer.precompiled_charsmap,
        "removes white space": normalizer.remove_extra_whitespaces,
        "does not mark spaces": not normalizer.escape_whitespaces,
        "has user-defined or unused pieces": any(
            p.type in (piece_type.USER_DEFINED, piece_type.UNUSED) for p in proto.pieces
        ),
        "has pieces that span words": any(" " in piece.lstrip(" ") for piece in pieces),
        "has characters that are no piece themselves": not pieces.issuperset(
            " " + "".join(pieces)
        ),
    }
    if errors := [message for message, failed in checks.items() if failed]:
        raise ValueError(f"Unsupported SentencePiece model: it {' and '.join(errors)}")
