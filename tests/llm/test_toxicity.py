"""The insults in this module are synthetic test data."""

import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import (
    assert_preserves_input_columns,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)
from tillwise.llm import queries
from tillwise.llm.tables import read_corpus_table
from tillwise.llm.toxicity import drop_toxic, fit_toxicity, kernel, score_toxicity
from tillwise.llm.toxicity.model import MODEL_SCHEMA, ToxicityModel
from tillwise.llm.toxicity.sentences import Sentences
from tillwise.operators.frames import create_literal_table

INSULTS = ["blockhead", "nincompoop", "dunderhead", "numbskull"]


def make_labels_df(spark, rows):
    return create_literal_table(spark, rows, "doc_id long, toxic int")


def generate_toxic_text(seed, *insults):
    rng = random.Random(seed)
    words = generate_text(seed, 80).split()
    for insult in insults or rng.choices(INSULTS, k=2):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on a training set in which a third of the texts are near-duplicates of one toxic text."""
    texts = [
        generate_toxic_text(seed) if seed % 5 == 0 else generate_text(seed, 80)
        for seed in range(400)
    ]
    texts += [f"{generate_toxic_text(0)} teapot saucer {n}" for n in range(200)]
    labels = [(i, int(i % 5 == 0 or i >= 400)) for i in range(600)]
    edge_case_labels = [(None, 1), (1, None), (5, 0), (700, 0), (9999, 1)]
    return fit_toxicity(
        make_documents_df(spark, [*enumerate(texts), (700, None)]),
        make_labels_df(spark, labels + edge_case_labels),
    )


def test_kernel_matches_reference_implementation():
    def extract_features(word):
        padded, weights = f"^{word}$", Counter()
        for i, j, k in combinations(range(len(padded)), 3):
            if k - i - 2 <= kernel.MAX_SKIPPED:
                weights[padded[i], padded[j], padded[k]] += kernel.DECAY ** (k - i - 2)
        norm = sum(weight**2 for weight in weights.values()) ** 0.5
        return Counter({key: weight / norm for key, weight in weights.items()})

    words = ["banana", "bandana", "", "a", "größe", "nanana" * 5]
    landmarks = kernel.LandmarkIndex(["banana", "größer", "a"])
    expected = [
        [
            sum(v * extract_features(b)[key] for key, v in extract_features(a).items())
            for b in landmarks.words
        ]
        for a in words
    ]
    np.testing.assert_allclose(
        landmarks.kernel(pa.array(words)),
        np.array(expected) ** kernel.DEGREE,
        atol=1e-6,
    )
    gram = landmarks.kernel(pa.array(landmarks.words))
    embeddings = gram @ landmarks.nystroem_map()
    np.testing.assert_allclose(embeddings @ embeddings.T, gram, atol=1e-5)


def test_held_out_accuracy(spark, large_tables):
    scores = queries.toxicity_scores(spark, large_tables)
    rows = scores.join(
        read_corpus_table(spark, large_tables, "labels"), "doc_id", "left"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in rows if row.held_out
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        >= 0.85
    )
    assert (
        confusion_matrix[0, 1] / (confusion_matrix[0, 1] + confusion_matrix[0, 0])
        <= 0.02
    )


def test_held_out_labels_do_not_change_scores(spark, small_tables, tmp_path):
    read_corpus_table(spark, small_tables, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    flipped_label = F.when(is_held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels = read_corpus_table(spark, small_tables, "labels")
    labels.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    before, after = (
        sorted(queries.toxicity_scores(spark, folder).collect())
        for folder in (small_tables, tmp_path)
    )
    assert before == after


def test_detects_insults_with_separators_and_padding(model):
    obfuscated_pairs = [
        ("blockxhead", "numbsskull"),
        ("B.L.O.C.K.head", "nin-com-poop"),
        ("n u m b s k u l l", "dunderrhead"),
    ]
    assert (
        min(
            model.score(
                pa.array(
                    [generate_toxic_text(1000, *pair) for pair in obfuscated_pairs]
                )
            ).to_pylist()
        )
        >= 0.3
    )


@pytest.mark.parametrize(
    "disguise",
    [
        lambda word: f"{word[:5]} {word[5:]}",
        lambda word: f"{word[:2]}x{word[2:4]}x{word[4:7]}x{word[7:]}",
        "x".join,
        "zz".join,
        lambda word: "".join(
            letter + filler for letter, filler in zip(word, "qwertyuiop")
        ),
        lambda word: "".join(letter * 3 for letter in word),
    ],
    ids=[
        "split",
        "padded thrice",
        "padded throughout",
        "doubly padded",
        "mixed padding",
        "stretched",
    ],
)
def test_split_and_heavily_padded_insults_score_same_as_originals(model, disguise):
    # The obfuscated spellings are synthetic test data.
    original_scores = model.score(
        pa.array([f"You {word} of the bace." for word in INSULTS])
    ).to_pylist()
    obfuscated_scores = model.score(
        pa.array([f"You {disguise(word)} of the bace." for word in INSULTS])
    ).to_pylist()
    assert min(original_scores) >= 0.3
    assert obfuscated_scores == pytest.approx(original_scores)


def test_words_are_not_joined_across_sentences_or_texts(model):
    sentences = model.read(pa.array(["the ninco", "mpoop of", "ninco. mpoop"]))
    assert "nincompoop" not in sentences.vocabulary.to_pylist()


def test_benign_words_similar_to_insults_are_unchanged():
    text = "more on the lobster we lose a mormon stud"
    sentences = Sentences.of(
        pa.array([text]), kernel.LandmarkIndex(["moron", "loser", "stupid"])
    )
    assert sentences.vocabulary.take(sentences.words).to_pylist() == text.split()


def test_likeness_matches_thresholded_max_kernel_similarity():
    rng = random.Random(0)
    landmarks = kernel.LandmarkIndex(["banana", "nab", "a"])
    words = pa.array(
        ["".join(rng.choices("abnö", k=rng.randrange(10))) for _ in range(5000)]
    )
    max_similarity = landmarks.kernel(words).max(axis=1)
    np.testing.assert_array_equal(
        landmarks.likeness(words, 0.3),
        np.where(max_similarity >= 0.3, max_similarity, 0),
    )


def test_clean_texts_and_benign_words_from_toxic_duplicates_are_not_flagged(model):
    texts = [generate_text(seed, 300) for seed in range(1000, 1100)] + [
        "teapot saucer teapot saucer",
        generate_text(1, 50_000),
    ]
    texts += [
        " ".join(
            word for word in generate_text(2, 100).split() for _ in range(30)
        ).replace(".", "")
    ]
    assert max(model.score(pa.array(texts)).to_pylist()) < 0.3


def test_score_increases_with_distinct_insults_but_not_repeats(model):
    single_score, repeated_score, distinct_score = model.score(
        pa.array(["Numbskull.", "Numbskull. " * 10, "Numbskull. Blockhead."])
    ).to_pylist()
    assert single_score == repeated_score < distinct_score


def test_model_round_trips_through_row(model):
    (row,) = pa.Table.from_pylist([model.as_row()], MODEL_SCHEMA).to_pylist()
    texts = pa.array([generate_toxic_text(1), generate_text(1, 80)])
    assert ToxicityModel.from_row(row).score(texts) == model.score(texts)


def test_handles_edge_case_rows(spark, model):
    text_with_toxic_suffix = generate_text(2, 100_000) + " you blockhead, you numbskull"
    rows = [
        (None, None),
        (1, ""),
        (2, "?! ."),
        (3, text_with_toxic_suffix),
        (4, "x" * 300_000),
        (5, generate_toxic_text(7)),
        (5, generate_toxic_text(7)),
    ]
    documents = with_clashing_columns(make_documents_df(spark, rows))
    scored = score_toxicity(documents, model).collect()
    assert [row.predicted for row in scored] == [0, 0, 0, 1, 0, 1, 1]
    assert all(0 <= row.score <= 1 for row in scored)
    assert_preserves_input_columns(drop_toxic(documents, model), documents)
    assert [row.doc_id for row in drop_toxic(documents, model).collect()] == [
        None,
        1,
        2,
        4,
    ]
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "labels", [[], [(1, 0)], [(1, 0), (2, 1), (3, 0), (4, 0), (5, 0)]]
)
def test_keeps_all_documents_when_training_data_has_no_toxic_words(spark, labels):
    documents = make_documents_df(spark, [(1, "some words"), (2, "")])
    assert (
        drop_toxic(
            documents, fit_toxicity(documents, make_labels_df(spark, labels))
        ).count()
        == 2
    )
