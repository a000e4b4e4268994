import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import (
    assert_preserves_input_columns,
    make_documents_df,
    linked_classes,
    generate_text,
    with_clashing_columns,
)
from tillwise.llm import classes, jaccard_join, queries
from tillwise.llm.jaccard_join import (
    drop_near_duplicates,
    cluster_near_duplicates,
    prune_candidate_pairs,
)
from tillwise.llm.minhash import (
    JaccardSettings,
    compute_shingle_sets,
    compute_signatures,
)
from tillwise.llm.tables import read_corpus_table
from tillwise.llm.tiles import pack_rows
from tillwise.operators.frames import create_literal_table


def brute_force_clusters(rows, threshold=0.8):
    shingle_sets = {}
    inverted_index = defaultdict(list)
    for doc_id, text in dict(rows).items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        shingle_sets[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    edges = {
        (a, b)
        for (a, b), n in overlaps.items()
        if n / (len(shingle_sets[a]) + len(shingle_sets[b]) - n) >= threshold
    }
    return linked_classes(list(shingle_sets), edges)


def found(result_df):
    rows = result_df.collect()
    assert len(rows) == len({row.doc_id for row in rows})
    assert all(row.kept == (row.doc_id == row.class_id) for row in rows)
    return {row.doc_id: (row.class_id, row.n_links) for row in rows}


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def test_full_table_matches_brute_force(spark, tables):
    rows = (
        read_corpus_table(spark, tables, "documents").select("doc_id", "text").collect()
    )
    expected = brute_force_clusters(rows)
    assert sum(degree > 0 for _, degree in expected.values()) > 50
    assert found(queries.near_duplicate_classes(spark, tables)) == expected


def test_large_group_is_split_into_tiles_and_each_edge_is_counted_once(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 20_000)
    monkeypatch.setattr(classes, "MAX_BROADCAST_KEYS", 0)
    base_text = generate_text(1, 200)
    shared_prefix = generate_text(2, 60)
    texts = [apply_random_edits(base_text, seed, seed % 5) for seed in range(400)]
    texts += [f"{shared_prefix} {generate_text(seed, 25)}" for seed in range(10, 110)]
    texts += [
        " ".join(generate_text(3, 700).split()[offset : offset + 100])
        for offset in range(0, 600, 8)
    ]
    rows = list(zip(random.Random(0).sample(range(-1000, 1000), len(texts)), texts))
    assert found(
        cluster_near_duplicates(make_documents_df(spark, rows).repartition(5))
    ) == brute_force_clusters(rows)


def test_edge_case_rows(spark):
    long_text = generate_text(4, 60_000)
    words = generate_text(5, 14).split()
    boundary_rows = [
        (10, " ".join(words)),
        (11, " ".join(words[:12])),
        (12, " ".join(words[3:])),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (5, "two\tWORDS "),
        (6, long_text),
        (7, long_text + " more"),
    ]
    rows += [
        *boundary_rows,
        (20, "said twice"),
        (20, "said twice"),
        (21, "one version"),
        (21, "another version"),
    ]
    docs_df = with_clashing_columns(
        make_documents_df(spark, [*rows, (None, "Two words")])
    )
    result = found(cluster_near_duplicates(docs_df))
    assert result == brute_force_clusters(rows)
    assert [result[i] for i in (1, 2, 5, 7, 11, 12, 20)] == [
        (1, 0),
        (2, 0),
        (4, 1),
        (6, 1),
        (10, 1),
        (12, 0),
        (20, 0),
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert_preserves_input_columns(deduplicated_df, docs_df)
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, 2, 3, 4, 6, 10, 12, 20, 21, None]
    )


def test_empty_table(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("compared", [32, 64, 128])
def test_pruning_bound_is_where_posterior_crosses_tolerance(compared):
    similarity = np.linspace(0, 1, 200_001)

    def posterior_above_threshold(n_matches):
        density = similarity**n_matches * (1 - similarity) ** (compared - n_matches)
        return density[similarity >= 0.8].sum() / density.sum()

    min_matches = JaccardSettings().least_agreements(compared)
    assert (
        posterior_above_threshold(min_matches - 1)
        < 1e-9
        <= posterior_above_threshold(min_matches)
    )


def test_unlikely_pairs_are_pruned_before_verification():
    base_text = generate_text(6, 300)
    texts = [
        base_text,
        apply_random_edits(base_text, 1, 3),
        " ".join(base_text.split()[:120]) + " " + generate_text(7, 180),
    ]
    signatures = pack_rows(
        compute_signatures(*compute_shingle_sets(pa.array(texts), 5), 128)
    )
    tile = pa.record_batch(
        {"tile": [0] * 3, "side": [0] * 3, "band": [0] * 3, "signature": signatures}
    )
    min_matches = [JaccardSettings().least_agreements(n) for n in (32, 64, 96, 128)]
    assert [
        pair
        for left, right in prune_candidate_pairs(tile, min_matches)
        for pair in zip(left, right)
    ] == [(0, 1)]


def test_minhash_match_counts_have_binomial_mean_and_variance():
    def count_matches(seed):
        words = generate_text(seed, 304).split()
        left, right = compute_signatures(
            *compute_shingle_sets(
                pa.array([" ".join(words), " ".join(words[:244])]), 5
            ),
            128,
        )
        return np.sum(left == right)

    match_counts = [count_matches(seed) for seed in range(400)]
    assert np.mean(match_counts) == pytest.approx(128 * 0.8, abs=0.8)
    assert np.var(match_counts) == pytest.approx(128 * 0.8 * 0.2, rel=0.25)


def test_connected_components_of_long_chain_and_star_graphs(spark):
    edges = [(i + 1, i) for i in range(60)] + [(999, leaf) for leaf in range(100, 140)]
    roots = dict(
        classes.connected_components(
            create_literal_table(spark, edges, "id long, root long")
        ).collect()
    )
    assert roots == {i: 0 for i in range(1, 61)} | {
        i: 100 for i in [*range(101, 140), 999]
    }
