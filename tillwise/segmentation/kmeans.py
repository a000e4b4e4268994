"""K-means with multiple initializations, fitting several values of k in shared passes over the data.

MLlib fits one k from one initialization and cannot warm-start from given centroids, so an elbow curve
with restarts would take thousands of passes. Here the restarts run on the grid summary, and only the best
run for each k is refined by Lloyd iterations over all points, which then converge in a few passes.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.segmentation.summary import GridSummary, squared_distances

NUM_INITS = 20
SEED = 42
MAX_PASSES = 300
# Convergence threshold on the sum of squared shifts of the standardized centroids.
TOLERANCE = 1e-4


def nearest_centroid(features: Sequence[str], centroids: np.ndarray) -> Column:
    """Return a struct of the nearest centroid's ``squared_distance`` and ``index``. Ties use the lowest index."""
    candidates = []
    for index, centroid in enumerate(centroids.tolist()):
        sq_distance_sql = " + ".join(
            f"pow(`{name}` - ({value!r}D), 2)"
            for name, value in zip(features, centroid)
        )
        candidates.append(
            f"struct({sq_distance_sql} AS squared_distance, {index} AS index)"
        )
    return F.array_min(
        F.expr(f"array({', '.join(candidates)})").cast(
            "array<struct<squared_distance double, index int>>"
        )
    )


@dataclass(frozen=True)
class KMeansFit:
    """K-means result: centroids, cluster sizes, cluster means and the within-cluster sum of squares (WCSS)."""

    features: tuple[str, ...]
    centres: np.ndarray
    members: np.ndarray
    means: np.ndarray
    wcss: float

    def cluster(self) -> Column:
        return nearest_centroid(self.features, self.centres)["index"]


def fit_kmeans(
    points_df: DataFrame,
    summary: GridSummary,
    ks: Iterable[int],
    starts: int = NUM_INITS,
    seed: int = SEED,
) -> dict[int, KMeansFit]:
    """Fit each k on the materialized ``points_df``. A fit has at most one centroid per distinct point."""
    if not len(summary):
        return {
            k: KMeansFit(
                summary.features, summary.means, summary.weights, summary.means, 0.0
            )
            for k in ks
        }
    unconverged = _select_initial_centroids(
        points_df.sparkSession, summary, list(ks), starts, seed
    )
    fits: dict[int, KMeansFit] = {}
    for _ in range(MAX_PASSES):
        if not unconverged:
            break
        fits |= _run_lloyd_iteration(points_df, summary.features, unconverged)
        unconverged = {
            k: fits[k].means
            for k in unconverged
            if ((fits[k].means - fits[k].centres) ** 2).sum() > TOLERANCE
        }
    if unconverged:
        raise ArithmeticError(
            f"K-means did not converge in {MAX_PASSES} passes for k in {sorted(unconverged)}"
        )
    return fits


def _cluster_totals(
    points: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return each cluster's total weight and its weighted sums of squared distances and coordinates."""
    sq_distances = squared_distances(centroids, points)
    assignments = sq_distances.argmin(axis=0)
    summands = [1.0, sq_distances.min(axis=0), *points.T]
    return np.column_stack(
        [
            np.bincount(assignments, weights * value, len(centroids))
            for value in summands
        ]
    )


def _update_centroids(totals: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute cluster means from ``_cluster_totals``. An empty cluster keeps its current centroid."""
    return np.divide(
        totals[:, 2:], totals[:, :1], out=centroids.copy(), where=totals[:, :1] > 0
    )


def _run_lloyd_iteration(
    points_df: DataFrame,
    features: tuple[str, ...],
    centroids_by_k: Mapping[int, np.ndarray],
) -> dict[int, KMeansFit]:
    """Run one Lloyd iteration for every k in a single pass, shuffling only per-cluster partial sums."""
    total_cols = [f"total_{i}" for i in range(len(features) + 2)]

    def compute_partial_totals(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points, unit_weights = batch.to_numpy(float), np.ones(len(batch))
            totals = np.vstack(
                [
                    _cluster_totals(points, unit_weights, centroids)
                    for centroids in centroids_by_k.values()
                ]
            )
            yield pd.DataFrame(totals, columns=total_cols).assign(
                slot=range(len(totals))
            )

    schema = ", ".join([*(f"{name} double" for name in total_cols), "slot long"])
    totals_df = (
        points_df.select(*features)
        .mapInPandas(compute_partial_totals, schema)
        .groupBy("slot")
        .sum(*total_cols)
    )
    stacked_totals = np.array(sorted(totals_df.collect()))[:, 1:]
    totals_per_k = np.split(
        stacked_totals,
        np.cumsum([len(centroids) for centroids in centroids_by_k.values()]),
    )
    return {
        k: KMeansFit(
            features,
            centroids,
            totals[:, 0].astype(np.int64),
            _update_centroids(totals, centroids),
            float(totals[:, 1].sum()),
        )
        for (k, centroids), totals in zip(centroids_by_k.items(), totals_per_k)
    }


def _select_initial_centroids(
    spark: SparkSession, summary: GridSummary, ks: Sequence[int], starts: int, seed: int
) -> dict[int, np.ndarray]:
    """Return the lowest-WCSS centroids for each k from ``starts`` runs on the summary, executed as Spark tasks."""
    cell_means = summary.means
    weights = summary.weights

    def fit_once(run_id: int) -> tuple:
        k = ks[run_id % len(ks)]
        init_index = run_id // len(ks)
        centroids = _kmeans_plus_plus_init(
            cell_means,
            weights,
            min(k, len(cell_means)),
            np.random.default_rng([seed, k, init_index]),
        )
        for _ in range(MAX_PASSES):
            totals = _cluster_totals(cell_means, weights, centroids)
            prev_centroids = centroids
            centroids = _update_centroids(totals, centroids)
            if np.array_equal(prev_centroids, centroids):
                break
        # Runs can find the same clusters in different orders, so sort to make cluster IDs deterministic.
        return (
            totals[:, 1].sum(),
            k,
            centroids[np.lexsort(centroids.round(9).T)].tolist(),
        )

    def fit_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (pd.DataFrame(map(fit_once, batch["id"])) for batch in batches)

    runs_df = spark.range(len(ks) * starts, numPartitions=max(len(ks), 1))
    results = runs_df.mapInPandas(
        fit_partition, "wcss double, k long, centres array<array<double>>"
    ).collect()
    return {
        k: np.array(min(result for result in results if result.k == k).centres)
        for k in ks
    }


def _kmeans_plus_plus_init(
    cell_means: np.ndarray,
    weights: np.ndarray,
    k: int,
    rng: np.random.Generator,
    num_trials: int = 3,
) -> np.ndarray:
    """Select initial centroids from the weighted cells with greedy k-means++ (Arthur and Vassilvitskii, 2007)."""
    selected = [rng.choice(len(cell_means), p=weights / weights.sum())]
    min_sq_distances = squared_distances(cell_means[selected], cell_means)[0]
    while len(selected) < k:
        candidates = rng.choice(
            len(cell_means),
            num_trials,
            p=weights * min_sq_distances / (weights @ min_sq_distances),
        )
        trial_sq_distances = np.minimum(
            min_sq_distances, squared_distances(cell_means[candidates], cell_means)
        )
        best_trial = (trial_sq_distances @ weights).argmin()
        selected.append(candidates[best_trial])
        min_sq_distances = trial_sq_distances[best_trial]
    return cell_means[selected]
