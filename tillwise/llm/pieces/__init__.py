"""SentencePiece encoding and decoding by suffix-array matching."""

from tillwise.llm.pieces.codec import decode_pieces, encode_pieces
from tillwise.llm.pieces.model import PieceModel, load_piece_model

__all__ = ["PieceModel", "decode_pieces", "encode_pieces", "load_piece_model"]
