import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tests.llm.samples import make_documents_df, generate_text, with_clashing_columns
from tillwise.llm import queries
from tillwise.llm.pieces import decode_pieces, encode_pieces
from tillwise.llm.pieces.codec import encode_batch
from tillwise.llm.pieces.lattice import build_suffix_array
from tillwise.llm.pieces.model import build_piece_model
from tillwise.llm.tables import read_corpus_table
from tillwise.operators.frames import create_literal_table


def read_proto() -> ModelProto:
    return ModelProto.FromString(
        Path(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL_FILE).read_bytes()
    )


@pytest.fixture(scope="module")
def model():
    return queries.production_piece_model()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=read_proto().SerializeToString())


def test_full_table_matches_sentencepiece_and_round_trips(
    spark, tables, model, library
):
    texts = dict(
        read_corpus_table(spark, tables, "documents").select("doc_id", "text").collect()
    )
    rows = decode_pieces(queries.piece_ids(spark, tables), model).toArrow().to_pylist()
    assert {row["doc_id"]: row["text"] for row in rows} == texts
    assert all(row["ids"] == library.encode(row["text"]) for row in rows)
    assert all(row["round_trip"] and row["n_tokens"] == len(row["ids"]) for row in rows)


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.text()
        | st.text("aeinrst .=-\n\ré▁", max_size=60)
        | st.text(" a*", max_size=60),
        max_size=12,
    )
)
def test_encoding_matches_sentencepiece_for_arbitrary_text(model, library, texts):
    assert encode_batch(pa.array(texts, pa.string()), model).to_pylist() == [
        library.encode(text) for text in texts
    ]


def test_unigram_model_selects_highest_scoring_segmentation():
    proto = read_proto()
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece, score in zip(
        proto.pieces, np.random.default_rng(0).uniform(-12, -3, len(proto.pieces))
    ):
        piece.score = score
    unigram_model = build_piece_model(proto)
    reference = SentencePieceProcessor(model_proto=proto.SerializeToString())
    texts = [generate_text(seed, 40) + "  größer\n𝔘" for seed in range(30)]
    for ids, text in zip(
        encode_batch(pa.array(texts), unigram_model).to_pylist(), texts
    ):
        assert reference.decode(ids) == text
        assert unigram_model.scores[ids].sum() == pytest.approx(
            unigram_model.scores[reference.encode(text)].sum(), abs=1e-3
        )


def test_rejects_models_that_normalize_text():
    proto = read_proto()
    proto.normalizer_spec.remove_extra_whitespaces = True
    with pytest.raises(ValueError, match="white space"):
        build_piece_model(proto)


def test_suffix_array_is_sorted_to_requested_depth():
    symbols = (
        np.random.default_rng(1)
        .choice([2, 3, 700], 3000, p=[0.9, 0.05, 0.05])
        .astype(np.uint16)
    )
    suffix_array = build_suffix_array(symbols, 16)
    prefixes = [symbols[start : start + 16].tolist() for start in suffix_array]
    assert sorted(suffix_array) == list(range(3000)) and prefixes == sorted(prefixes)


def test_edge_case_rows(spark, model, library):
    texts = [
        None,
        "",
        " ",
        "same",
        "same",
        "<s> \x00 😀 世界",
        generate_text(0, 100_000),
        "ab" * 5000,
        "mark▁here",
    ]
    rows = encode_pieces(
        with_clashing_columns(make_documents_df(spark, [(None, t) for t in texts])),
        model,
    ).collect()
    assert [row.ids for row in rows] == [library.encode(text or "") for text in texts]
    assert [row.round_trip for row in rows] == [True] * 8 + [False]
    assert {row.record for row in rows} == {"mine"}
    assert encode_pieces(make_documents_df(spark, []), model).collect() == []


def test_decodes_edge_case_token_ids(spark, model, library):
    hello_ids = library.encode("Hello")
    id_lists = [
        None,
        [],
        [1, *hello_ids, 2],
        [*hello_ids, None, 10**6],
        [library.piece_to_id("<0xFF>")],
    ]
    decoded_df = decode_pieces(
        create_literal_table(
            spark, [(ids, "old") for ids in id_lists], "ids array<int>, text string"
        ),
        model,
    )
    assert [row.text for row in decoded_df.collect()] == [
        "",
        "",
        "Hello",
        "Hello ⁇  ⁇ ",
        "�",
    ]
