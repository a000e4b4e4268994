"""Compute the elbow curve and select k by silhouette score."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.frames import create_literal_table
from tillwise.segmentation.kmeans import KMeansFit
from tillwise.segmentation.silhouette import silhouette_scores
from tillwise.segmentation.summary import GridSummary
from tillwise.sources.storage import checkpoint

MAX_K = 10
MAX_SILHOUETTE_K = 9


def candidate_k_values(summary: GridSummary, max_k: int = MAX_K) -> range:
    """Return the values of k from 1 to ``max_k`` that are below the number of distinct points."""
    return range(1, min(max_k, len(summary) - 1) + 1)


def mean_silhouettes(
    points_df: DataFrame, fits: Mapping[int, KMeansFit], width: float
) -> dict[int, float]:
    """Compute the mean silhouette score of each fit on ``points_df`` in a single scoring pass."""
    if not fits:
        return {}
    features = next(iter(fits.values())).features
    label_exprs = {f"cluster_of_{k}": fit.cluster() for k, fit in fits.items()}
    labeled_df = checkpoint(points_df.select(*features).withColumns(label_exprs))
    scores_df = labeled_df.select(
        silhouette_scores(labeled_df, features, list(label_exprs), width).alias("score")
    )
    return dict(
        zip(
            fits,
            scores_df.agg(*(F.avg(f"score.{name}") for name in label_exprs)).first(),
        )
    )


def k_sweep(
    points_df: DataFrame,
    summary: GridSummary,
    fits: Mapping[int, KMeansFit],
    feature_names: Sequence[str],
    max_silhouette_k: int = MAX_SILHOUETTE_K,
) -> DataFrame:
    """Return one row per k and cluster with its size and centroid, plus the ``wcss`` and ``silhouette`` for that k.

    ``is_best`` flags the smallest k with the highest silhouette score.
    """
    fits_to_score = {k: fits[k] for k in sorted(fits) if 2 <= k <= max_silhouette_k}
    silhouettes = mean_silhouettes(points_df, fits_to_score, summary.width)
    best_k = max(silhouettes, key=silhouettes.get, default=None)
    rows = [
        (k, cluster_id, size, *centroid, fit.wcss, silhouettes.get(k), k == best_k)
        for k, fit in fits.items()
        for cluster_id, (size, centroid) in enumerate(
            zip(fit.members.tolist(), fit.centres.tolist())
        )
    ]
    centroid_ddl = ", ".join(f"centre_{name} double" for name in feature_names)
    schema = f"k int, cluster int, members long, {centroid_ddl}, wcss double, silhouette double, is_best boolean"
    return create_literal_table(points_df.sparkSession, rows, schema)
