"""Silhouette scores (Rousseeuw, 1987) using Euclidean distance. MLlib's evaluator uses squared Euclidean.

Each point is scored against the cells of a grid summary instead of all other points, so the cost
is linear in the row count. Scores are exact when the summary is exact; otherwise the approximation
error shrinks with the square of the cell width.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.frames import global_window_sum
from tillwise.segmentation.summary import squared_distances, build_grid_summary

# Number of points scored at a time, chosen so the distance matrix fits in the CPU cache.
_POINTS_PER_BLOCK = 64


def silhouette_scores(
    points_df: DataFrame,
    features: Sequence[str],
    label_cols: Sequence[str],
    width: float = 0.0,
) -> Column:
    """Return a struct with one silhouette score per label column for each row of the materialized ``points_df``.

    ``width`` is the grid cell width. Labels must not be null. A point in a singleton cluster scores 0,
    and a column with only one distinct label scores null.
    """
    summary = build_grid_summary(points_df, features, label_cols, width)
    means = summary.means
    weights = summary.weights
    cell_index = pd.Index(summary.ids)
    # Only variance orthogonal to the point-to-cell direction increases the mean distance to the cell's points.
    orthogonal_variance = summary.variances * (1 - 1 / len(features))
    label_codes = [
        np.unique([labels[i] for labels in summary.labels], return_inverse=True)[1]
        for i in range(len(label_cols))
    ]
    memberships = [
        weights[:, None] * (codes[:, None] == np.unique(codes)) for codes in label_codes
    ]

    def score_block(block: np.ndarray, cell_positions: np.ndarray) -> np.ndarray:
        distances = np.sqrt(squared_distances(block, means) + orthogonal_variance)
        # Correct for each point's own cell containing the point itself, at distance 0.
        distances[np.arange(len(block)), cell_positions] *= np.sqrt(
            1 - 1 / weights[cell_positions]
        )
        scores = [
            _scores_from_distance_sums(
                distances @ m, m.sum(axis=0), codes[cell_positions]
            )
            for m, codes in zip(memberships, label_codes)
        ]
        return np.column_stack(scores)

    @F.pandas_udf(", ".join(f"`{name}` double" for name in label_cols))
    def score_batch(cell_ids: pd.Series, coordinates: pd.DataFrame) -> pd.DataFrame:
        split_indices = range(_POINTS_PER_BLOCK, len(cell_ids), _POINTS_PER_BLOCK)
        blocks = np.split(coordinates.to_numpy(float), split_indices), np.split(
            cell_index.get_indexer(cell_ids), split_indices
        )
        return pd.DataFrame(
            np.vstack(list(map(score_block, *blocks))), columns=list(label_cols)
        )

    return score_batch(summary.cell, F.struct(*features))


def _scores_from_distance_sums(
    distance_sums: np.ndarray, cluster_sizes: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Compute silhouette scores from point-to-cluster distance sums, cluster sizes and each point's label."""
    if len(cluster_sizes) < 2:
        return np.full(len(labels), np.nan)
    is_own_cluster = labels[:, None] == np.arange(len(cluster_sizes))
    intra_dist = distance_sums[is_own_cluster] / np.maximum(
        cluster_sizes[labels] - 1, 1
    )
    inter_dist = np.where(is_own_cluster, np.inf, distance_sums / cluster_sizes).min(
        axis=1
    )
    max_dist = np.maximum(intra_dist, inter_dist)
    return np.divide(
        inter_dist - intra_dist,
        max_dist,
        out=np.zeros(len(labels)),
        where=(max_dist > 0) & (cluster_sizes[labels] > 1),
    )


def silhouette_by_label(
    points_df: DataFrame, features: Sequence[str], label_col: str, width: float = 0.0
) -> DataFrame:
    """Return ``members`` and the mean ``silhouette`` for each non-null label, along with the overall mean."""
    labeled_df = points_df.where(F.isnotnull(label_col))
    scored_df = labeled_df.withColumn(
        "score", silhouette_scores(labeled_df, features, [label_col], width)[label_col]
    )
    totals_df = scored_df.groupBy(label_col).agg(
        F.count("*").alias("members"), F.sum("score").alias("total")
    )
    return totals_df.select(
        label_col,
        "members",
        F.expr("total / members AS silhouette"),
        (global_window_sum("total") / global_window_sum("members")).alias(
            "overall_silhouette"
        ),
    )
