"""A compact grid summary of a DataFrame of points, similar to BIRCH (Zhang et al., 1996).

Spark bins the points into grid cells and aggregates each cell's count, mean and variance. Steps that
are quadratic or need many restarts run on the cells, and Spark applies the result to every point.
The number of cells depends on the cell width and the data distribution, not on the row count.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.frames import collect_at_most

# Exceeding this limit raises an error instead of falling back to a coarser grid.
MAX_CELLS = 200_000


@dataclass(frozen=True)
class GridSummary:
    """Per-cell statistics in deterministic order. ``cell`` is the expression that computes a point's cell ID."""

    features: tuple[str, ...]
    cell: Column
    width: float
    ids: np.ndarray
    labels: list[tuple]
    weights: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    def __len__(self) -> int:
        return len(self.ids)

    @property
    def hidden_squares(self) -> float:
        """The within-cell sum of squares: the total squared distance from each point to its cell mean."""
        return float(self.weights @ self.variances)


def build_grid_summary(
    points_df: DataFrame,
    features: Sequence[str],
    label_cols: Sequence[str] = (),
    width: float = 0.0,
) -> GridSummary:
    """Aggregate points into grid cells of size ``width``. A width of 0 gives one cell per distinct point.

    Points that differ in any of ``label_cols`` never share a cell.
    """
    cell_id = F.xxhash64(
        *(F.floor(F.col(name) / width) if width else name for name in features),
        *label_cols,
    )
    mean_func = F.avg if width else F.min
    variance = sum(F.var_pop(name) for name in features) if width else F.lit(0.0)
    cells_df = points_df.groupBy(
        cell_id.alias("id"), F.struct(*label_cols).alias("labels")
    ).agg(
        F.count("*").alias("weight"),
        F.array(*map(mean_func, features)).alias("mean"),
        variance.alias("variance"),
    )
    rows = collect_at_most(
        cells_df,
        MAX_CELLS,
        "grid cells; standardize the features or ask for less accuracy",
    )
    rows.sort(key=lambda row: (row.labels, [round(value, 9) for value in row.mean]))
    return GridSummary(
        features=tuple(features),
        cell=cell_id,
        width=width,
        ids=np.array([row.id for row in rows], dtype=np.int64),
        labels=[tuple(row.labels) for row in rows],
        weights=np.array([row.weight for row in rows], dtype=float),
        means=np.array([row.mean for row in rows], dtype=float).reshape(
            len(rows), len(features)
        ),
        variances=np.array([row.variance for row in rows], dtype=float),
    )


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the points-by-centroids matrix of squared Euclidean distances. Identical vectors give exactly 0."""
    return sum(np.subtract.outer(p, c) ** 2 for p, c in zip(points.T, centroids.T))
