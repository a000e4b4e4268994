import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import (
    assert_preserves_input_columns,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)
from tillwise.llm import queries
from tillwise.llm.mixing import Mixture, fixed_weights, mix_sources, plan_copies
from tillwise.llm.tables import read_corpus_table


def compute_expected_targets(sizes: dict) -> dict:
    """Allocate the budget by weight, capping each source at twice its size and redistributing the excess."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)
    }, {}
    while True:
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped
        )
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining_budget * weight / uncapped_weight
            for source, weight in weights.items()
            if source not in capped
        }
        if not (
            newly_capped := {
                source: 2 * sizes[source]
                for source in targets
                if targets[source] > 2 * sizes[source]
            }
        ):
            return targets | capped
        capped |= newly_capped


def assert_matches_mixture(rows) -> None:
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in compute_expected_targets(sizes).items():
        source_rows, sampling_rate = rows_by_source[source], target / max(
            sizes[source], 1
        )
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert {row.copies for row in source_rows} <= {
            math.floor(sampling_rate),
            math.ceil(sampling_rate),
        }
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - sampling_rate * len(source_rows)
            )
            < 1.001
        )
        assert abs(sum(row.copies * row.size for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def test_full_table_matches_target_mixture(spark, tables):
    texts = dict(
        read_corpus_table(spark, tables, "documents").select("doc_id", "text").collect()
    )
    rows = queries.source_mix(spark, tables).collect()
    assert {row.doc_id: row.size for row in rows} == {
        i: len(re.findall(r"(?a)\S+", t)) for i, t in texts.items()
    }
    assert all(row.taken == row.size * row.copies for row in rows)
    assert_matches_mixture(rows)


def test_sampling_depends_on_seed_but_not_on_partitioning(spark, tables):
    docs_df = read_corpus_table(spark, tables, "documents")

    def get_copy_counts(df, seed):
        return dict(
            plan_copies(df, Mixture(F.lit(1), budget=0.7, seed=seed))
            .select("doc_id", "copies")
            .collect()
        )

    assert (
        get_copy_counts(docs_df.repartition(7), 0)
        == get_copy_counts(docs_df, 0)
        != get_copy_counts(docs_df, 1)
    )


def test_drops_unweighted_sources_and_enforces_max_repeats(spark):
    docs_df = make_documents_df(
        spark, [(i, "one two", "en", ["a", "b", None][i % 3]) for i in range(300)]
    )
    mixed_df = mix_sources(
        docs_df, Mixture(fixed_weights({"a": 9, None: 1}), budget=1.25, max_repeats=3)
    )
    assert Counter(row.source for row in mixed_df.collect()) == {"a": 300, None: 75}


def test_edge_case_rows(spark):
    rows = [(i, generate_text(i, 5 + i % 40), None, "hot") for i in range(400)] + [
        (7, "same row", "en", "hot")
    ] * 30
    rows += [
        (None, None, "en", None),
        (500, "", "en", "empty"),
        (501, "a\xa0b\x0bc", "en", None),
    ]
    rows += [(502, generate_text(0, 50_000), "en", "é"), (503, "x", "en", "Z")]
    rows += [(504, "y", "en", "😀"), (505, "z", "en", "ﬁ")]
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    plan_rows = plan_copies(docs_df, queries.production_mixture()).collect()
    assert len(plan_rows) == len(rows)
    assert_matches_mixture(plan_rows)
    mixed_df = mix_sources(docs_df, queries.production_mixture())
    assert_preserves_input_columns(mixed_df, docs_df)
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        r.doc_id for r in plan_rows for _ in range(r.copies)
    )
    assert (
        mix_sources(
            make_documents_df(spark, []), queries.production_mixture()
        ).collect()
        == []
    )
