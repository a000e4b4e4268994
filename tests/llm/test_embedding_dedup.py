from collections import defaultdict

import numpy as np
import pytest

from tests.llm.samples import linked_classes, with_clashing_columns
from tillwise.llm import queries
from tillwise.llm.embedding_dedup import (
    PigeonholeSettings,
    cluster_duplicate_embeddings,
)
from tillwise.llm.tables import SCHEMAS, read_corpus_table
from tillwise.operators.frames import create_literal_table


def brute_force_clusters(rows, threshold=0.98):
    vectors_by_label_and_dims = defaultdict(dict)
    edges = set()
    for vec_id, vector, label in rows:
        values = np.array(vector or [], np.float32).astype(float)
        if label is not None and np.isfinite(values).all() and values.any():
            vectors_by_label_and_dims[label, len(values)][vec_id] = (
                values / np.linalg.norm(values)
            )
    for unit_vectors in vectors_by_label_and_dims.values():
        ids, matrix = list(unit_vectors), np.array(list(unit_vectors.values()))
        edges |= {
            (ids[a], ids[b])
            for a, b in np.argwhere(np.triu(matrix @ matrix.T >= threshold, 1))
        }
    return linked_classes([row[0] for row in rows], edges)


def found(result_df):
    rows = result_df.collect()
    assert len(rows) == len({row.vec_id for row in rows})
    assert all(row.kept == (row.vec_id == row.component_id) for row in rows)
    return {row.vec_id: (row.component_id, row.n_links) for row in rows}


def generate_clustered_vectors(dims, noise):
    """Generate clusters whose internal cosine similarities fall on both sides of the threshold.

    One cluster holds a third of the rows, and some vectors are exact duplicates.
    """
    rng = np.random.default_rng(dims)
    centroids = rng.normal(size=(120, dims))[
        np.append(np.zeros(300, int), rng.integers(120, size=600))
    ]
    vectors = (centroids + noise * rng.normal(size=centroids.shape)) * rng.uniform(
        0.1, 9, (900, 1)
    )
    vectors[rng.integers(900, size=60)] = vectors[5]
    return [
        (int(i), v.tolist(), int(rng.integers(2)))
        for i, v in zip(rng.permutation(900) - 50, vectors)
    ]


@pytest.mark.parametrize(
    "dims, noise, settings",
    [
        (64, 0.14, PigeonholeSettings(cell_rows=40)),
        (13, 0.3, PigeonholeSettings(threshold=0.9, block_dims=4, cell_width=1.0)),
    ],
)
def test_clusters_match_brute_force(spark, dims, noise, settings):
    rows = generate_clustered_vectors(dims, noise)
    expected = brute_force_clusters(rows, settings.threshold)
    assert 100 < sum(degree > 0 for _, degree in expected.values()) < len(rows)
    assert (
        found(
            cluster_duplicate_embeddings(
                create_literal_table(spark, rows, SCHEMAS["embeddings"]), settings
            )
        )
        == expected
    )


def test_full_table_matches_brute_force(spark, tables):
    rows = read_corpus_table(spark, tables, "embeddings").collect()
    assert found(queries.embedding_duplicates(spark, tables)) == brute_force_clusters(
        rows
    )


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    high_dim_vector = np.random.default_rng(0).normal(size=5000)
    rows = [(i, vector, 0) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0], 0),
        (23, [1.0, 2.0], 1),
    ]
    rows += [
        (24, [1e-30, 2e-30], 0),
        (24, [1e-30, 2e-30], 0),
        (25, [1.0, 2.0, 0.0], 0),
        (26, [-1.0, -2.0], 0),
    ]
    rows += [
        (30, high_dim_vector.tolist(), 0),
        (31, (high_dim_vector + 0.01).tolist(), 0),
    ]
    embeddings_df = create_literal_table(
        spark, [*rows, (None, [1.0, 2.0], 0)], SCHEMAS["embeddings"]
    )
    result = found(cluster_duplicate_embeddings(with_clashing_columns(embeddings_df)))
    assert result == brute_force_clusters(rows)
    assert {i for i, (_, degree) in result.items() if degree} == {22, 24, 30, 31}


def test_empty_table(spark):
    assert (
        cluster_duplicate_embeddings(
            create_literal_table(spark, [], SCHEMAS["embeddings"])
        ).collect()
        == []
    )
