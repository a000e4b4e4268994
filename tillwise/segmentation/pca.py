"""Principal component analysis (PCA) computed from a single aggregation."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def principal_components(
    points_df: DataFrame, features: Sequence[str], k: int = 2
) -> dict[str, Column]:
    """Return columns for the centred scores (``pc1`` to ``pc<k>``) and explained variance ratios (``explained_<i>``).

    Each component's sign is chosen so that its largest loading is positive, which makes scores deterministic.
    """
    means, covariances = points_df.agg(
        F.array(*map(F.avg, features)),
        F.array(*(F.covar_pop(a, b) for a in features for b in features)),
    ).first()
    covariance_matrix = np.nan_to_num(np.array(covariances, dtype=float)).reshape(
        len(features), -1
    )
    eigenvalues, eigenvectors = np.linalg.eigh(covariance_matrix)
    variance_ratios = eigenvalues.clip(0) / (eigenvalues.sum() or 1.0)

    scores, explained = {}, {}
    for rank in range(1, k + 1):
        component = eigenvectors[:, -rank]
        loadings = component * np.sign(component[np.abs(component).round(12).argmax()])
        terms = zip(features, means, loadings.tolist())
        scores[f"pc{rank}"] = sum(
            (F.col(name) - mean) * loading for name, mean, loading in terms
        )
        explained[f"explained_{rank}"] = F.lit(float(variance_ratios[-rank]))
    return scores | explained
