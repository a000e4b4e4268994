"""Ward's hierarchical clustering (Ward, 1963) on the cells of a grid summary.

Ward's criterion needs only the size and mean of each cluster, so merging cells gives the same heights
as merging their points. The tree is exact when the summary is exact; otherwise the only approximation
is that points in the same cell are treated as already merged.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators.frames import create_literal_table
from tillwise.segmentation.summary import GridSummary, build_grid_summary

# Maximum number of dendrogram leaves shown in any report.
DENDROGRAM_LEAVES = 40
# Maximum fraction of the within-leaf variance that may be lost to the grid, regardless of row count.
MAX_LOST_VARIANCE_SHARE = 0.04
# Initial and minimum cell widths, in standard deviations. Below the minimum, an exact summary is used.
_WIDEST, _NARROWEST = 2.0**-3, 2.0**-12


class Merge(NamedTuple):
    """A merge of two clusters. A cluster's ID is the index of its first cell, so the result keeps ID ``left``."""

    left: int
    right: int
    height: float
    members: int
    mean: list[float]


def compute_ward_merges(means: np.ndarray, weights: np.ndarray) -> list[Merge]:
    """Return all merges by ascending height, breaking ties by lowest index. Memory is linear in the cell count."""
    centroids = means.T.copy()
    sizes = weights.copy()
    num_cells = len(weights)
    is_merged = np.zeros(num_cells, dtype=bool)
    nearest = np.full(num_cells, -1)
    min_cost = np.full(num_cells, np.inf)

    def update_nearest_neighbour(cluster: int) -> None:
        candidates = slice(cluster + 1, None)
        sq_distances = (
            (centroids[:, candidates] - centroids[:, cluster, None]) ** 2
        ).sum(axis=0)
        costs = sq_distances * (
            2
            * sizes[cluster]
            * sizes[candidates]
            / (sizes[cluster] + sizes[candidates])
        )
        costs[is_merged[candidates]] = np.inf
        best_offset = costs.argmin()
        nearest[cluster], min_cost[cluster] = (
            cluster + 1 + best_offset,
            costs[best_offset],
        )

    for cluster in range(num_cells - 1):
        update_nearest_neighbour(cluster)
    merges, height = [], 0.0
    for _ in range(num_cells - 1):
        left = int(min_cost.argmin())
        right = int(nearest[left])
        height = max(height, float(np.sqrt(min_cost[left])))
        sizes[left] += sizes[right]
        centroids[:, left] += (
            (centroids[:, right] - centroids[:, left]) * sizes[right] / sizes[left]
        )
        is_merged[right], nearest[right], min_cost[right] = True, -1, np.inf
        merges.append(
            Merge(left, right, height, int(sizes[left]), centroids[:, left].tolist())
        )
        # A merged cluster is never closer to a third than its closer child was, so other neighbours remain valid.
        for cluster in np.flatnonzero((nearest == left) | (nearest == right)):
            update_nearest_neighbour(cluster)
    return merges


class WardTree:
    """A Ward linkage tree over the cells of a grid summary, which can be cut at any number of clusters."""

    def __init__(self, summary: GridSummary):
        self.summary = summary
        self.merges = compute_ward_merges(summary.means, summary.weights)

    @classmethod
    def grow(
        cls,
        points_df: DataFrame,
        features: Sequence[str],
        max_variance_loss: float = MAX_LOST_VARIANCE_SHARE,
    ) -> "WardTree":
        """Fit a tree on standardized points, refining the grid to meet ``max_variance_loss``. Use 0 for an exact tree."""
        width = _WIDEST if max_variance_loss else 0.0
        while (
            tree := cls(build_grid_summary(points_df, features, width=width))
        ).hidden_share > max_variance_loss:
            width /= 2 ** math.ceil(math.log(tree.hidden_share / max_variance_loss, 4))
            width = width if width >= _NARROWEST else 0.0
        return tree

    @property
    def hidden_share(self) -> float:
        """The within-cell variance as a fraction of the variance within the dendrogram's leaves."""
        within_cell_ss = self.summary.hidden_squares
        within_leaf_merges = self.merges[: 1 - DENDROGRAM_LEAVES]
        return within_cell_ss and within_cell_ss / (
            within_cell_ss + sum(merge.height**2 / 2 for merge in within_leaf_merges)
        )

    def accuracy(self, spark: SparkSession) -> DataFrame:
        """Return one row with the grid's ``cell_width`` and the fractions of total and within-leaf variance lost."""
        grid = self.summary
        total_ss = self.summary.hidden_squares + sum(
            merge.height**2 / 2 for merge in self.merges
        )
        row = (
            int(grid.weights.sum()),
            len(grid),
            grid.width,
            total_ss and grid.hidden_squares / total_ss,
            self.hidden_share,
        )
        shares_ddl = "lost_variance_share double, lost_leaf_variance_share double"
        return create_literal_table(
            spark, [row], f"members long, cells long, cell_width double, {shares_ddl}"
        )

    def _first_cells(self, num_clusters: int) -> np.ndarray:
        """Map each cell to the first cell of its cluster after cutting the tree into at most ``num_clusters``."""
        first_cells = np.arange(len(self.summary))
        for merge in reversed(self.merges[: max(len(self.summary) - num_clusters, 0)]):
            first_cells[merge.right] = first_cells[merge.left]
        return first_cells

    def label(self, points_df: DataFrame, **cuts: int) -> DataFrame:
        """Add a column of zero-based cluster IDs for each ``column_name=num_clusters`` keyword argument."""
        labels = [
            np.unique(self._first_cells(k), return_inverse=True)[1].tolist()
            for k in cuts.values()
        ]
        schema = ", ".join(["cell long", *(f"{name} int" for name in cuts)])
        cell_labels_df = create_literal_table(
            points_df.sparkSession, zip(self.summary.ids.tolist(), *labels), schema
        )
        return (
            points_df.withColumn("cell", self.summary.cell)
            .join(F.broadcast(cell_labels_df), "cell")
            .drop("cell")
        )

    def linkage(self, spark: SparkSession) -> DataFrame:
        """Return one row per merge. Clusters are named by their first cell's labels, or its index if unlabeled."""
        names = [
            ", ".join(map(str, labels or [index]))
            for index, labels in enumerate(self.summary.labels)
        ]
        rows = [
            (step, names[merge.left], names[merge.right], merge.height, merge.members)
            for step, merge in enumerate(self.merges, start=1)
        ]
        return create_literal_table(
            spark,
            rows,
            "step int, left_name string, right_name string, height double, members long",
        )

    def dendrogram(
        self,
        spark: SparkSession,
        feature_names: Sequence[str],
        num_leaves: int,
        num_clusters: int,
    ) -> DataFrame:
        """Return the dendrogram truncated to ``num_leaves``: leaf nodes, then merge nodes, each with its ``parent``.

        ``cut_height`` is the height of the merge that would leave fewer than ``num_clusters`` clusters.
        """
        means = self.summary.means
        weights = self.summary.weights
        first_cells = self._first_cells(num_leaves)
        node_by_cell = {
            cell: node for node, cell in enumerate(np.unique(first_cells).tolist())
        }
        nodes = [
            (
                int(weights[leaf_mask].sum()),
                *np.average(means[leaf_mask], 0, weights[leaf_mask]).tolist(),
                0.0,
            )
            for leaf_mask in (first_cells == cell for cell in node_by_cell)
        ]
        parents = {}
        for merge in self.merges[len(self.summary) - len(nodes) :]:
            parents[node_by_cell[merge.left]] = parents[node_by_cell[merge.right]] = (
                len(nodes)
            )
            node_by_cell[merge.left] = len(nodes)
            nodes.append((merge.members, *merge.mean, merge.height))
        cut_height = (
            nodes[1 - num_clusters][-1] if 1 < num_clusters <= len(nodes) + 1 else None
        )

        centroid_ddl = ", ".join(f"centre_{name} double" for name in feature_names)
        return create_literal_table(
            spark,
            [
                (node, parents.get(node), *stats, cut_height)
                for node, stats in enumerate(nodes)
            ],
            f"node int, parent int, members long, {centroid_ddl}, height double, cut_height double",
        )
