"""Tests for the corpus pipeline. The injected insults and email addresses are synthetic."""

import re
from collections import Counter

import pytest

import corpus_pipeline
from tests.comparison import assert_same_table
from tests.llm.samples import make_documents_df, generate_text, with_clashing_columns
from tests.test_executor_loss import simulate_executor_loss
from tillwise.llm import queries
from tillwise.llm.pieces import decode_pieces
from tillwise.llm.tables import read_corpus_table
from tillwise.sources.storage import checkpoint_as_parquet


def test_each_stage_transforms_previous_stage_output(spark, tables):
    original_text = generate_text(1, 300)
    # Random text this long contains an insult by chance, so strip it out.
    long_text = generate_text(3, 20_000).replace("loser", "")
    injected_rows = [
        (-1, f"{generate_text(0, 200)} you stupid idiot, you worthless moron."),
        (-3, original_text),
        (-2, f"{original_text} and one more"),
        (-4, f"{generate_text(2, 50)} write to kim@example.org"),
        *[(-5, long_text, None, None)] * 2,
        (-6, None),
        (-7, ""),
        (None, generate_text(4, 30)),
    ]
    docs_df = with_clashing_columns(
        read_corpus_table(spark, tables, "documents").union(
            make_documents_df(spark, injected_rows)
        )
    )
    stage_dfs = [docs_df]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            checkpoint_as_parquet(stage(spark, stage_dfs[-1], tables), name)
        )
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    decoded_df = decode_pieces(stage_dfs.pop(), queries.production_piece_model())
    raw, non_toxic, deduplicated, redacted, mixed, tokenized = (
        Counter(map(tuple, df.select("doc_id", "text").collect()))
        for df in (*stage_dfs, decoded_df)
    )

    def get_injected_ids(row_counts):
        return sorted(
            doc_id
            for doc_id, _ in row_counts.elements()
            if doc_id is not None and doc_id < 0
        )

    assert deduplicated <= non_toxic <= raw and deduplicated.total() > 0.7 * raw.total()
    assert get_injected_ids(raw - non_toxic) == [-1]
    assert get_injected_ids(non_toxic - deduplicated) == [-5, -2]
    assert (
        len({text for _, text in deduplicated})
        == deduplicated.total()
        == redacted.total()
    )
    assert dict(redacted.keys())[-4].endswith("write to [EMAIL]")
    assert not any("@" in (text or "") for _, text in redacted)
    assert mixed.keys() <= redacted.keys() and set(mixed.values()) == {1, 2}
    assert tokenized == Counter(
        (doc_id, text or "") for doc_id, text in mixed.elements()
    )


def test_empty_tables_produce_empty_output(spark, small_tables, tmp_path):
    for name in ("documents", "labels"):
        read_corpus_table(spark, small_tables, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.columns == [
        "doc_id",
        "lang",
        "source",
        "n_chars",
        "ids",
        "n_tokens",
        "round_trip",
    ]
    assert result_df.collect() == []


@pytest.mark.parametrize("query", [queries.source_mix, queries.personal_data_report])
def test_sql_operators_avoid_python_udfs_and_survive_executor_loss(
    spark, small_tables, query
):
    result_df = query(spark, small_tables)
    expected = result_df.toArrow()
    simulate_executor_loss(spark)
    assert_same_table(result_df.toArrow(), expected)
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop",
        result_df._jdf.queryExecution().toString(),
    )
