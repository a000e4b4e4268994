"""Brute-force reference implementations used to test the library's algorithms."""

import csv
import io
import re
from datetime import datetime
from itertools import combinations

import numpy as np
import pandas as pd

MISSING = {"", "NA", "N/A", "NaN", "nan", "NULL", "null", "None"}
ALIASES = {"InvoiceNo": "Invoice", "CustomerID": "Customer ID"}


def parse_csv_rows(content: bytes, encoding: str) -> list[list[str]]:
    return [
        row
        for row in csv.reader(io.StringIO(content.decode(encoding), newline=""))
        if row
    ]


def _make_number_parser(pattern: str, number_type):
    def parse(text: str):
        if not re.fullmatch(pattern, text):
            raise ValueError(text)
        return number_type(float(text))

    return parse


def parse_valid_records(content: bytes, clean: bool = False) -> list[tuple]:
    """Parse a raw export, or a cleaned file with a revenue column, into typed records. Skip malformed rows."""
    parse_decimal = _make_number_parser(r"-?\d+(\.\d+)?", float)
    time_format = "%Y-%m-%d %H:%M:%S" if clean else "%m/%d/%Y %H:%M"
    parsers = {
        "Invoice": str,
        "StockCode": str,
        "Description": str,
        "Quantity": _make_number_parser(r"-?\d+", int),
        "InvoiceDate": lambda text: datetime.strptime(text, time_format),
        "Price": parse_decimal,
        "Customer ID": _make_number_parser(r"\d+(\.0)?", int),
        "Country": str,
    } | ({"Total_Revenue": parse_decimal} if clean else {})
    header, *records = parse_csv_rows(content, "utf-8" if clean else "latin-1") or [[]]
    column_names = [ALIASES.get(name.strip(), name.strip()) for name in header]
    valid_records = []
    for record in records:
        try:
            fields = dict(zip(column_names, record, strict=True))
            valid_records.append(
                tuple(
                    None if fields[n] in MISSING else parse(fields[n])
                    for n, parse in parsers.items()
                )
            )
        except (KeyError, ValueError):
            continue
    return valid_records


def clean(lines_df: pd.DataFrame) -> pd.DataFrame:
    """Apply the cleaning rules to a pandas DataFrame with the eight business columns."""
    is_cancelled = lines_df.invoice.map(
        lambda invoice: isinstance(invoice, str) and invoice[:1] == "C"
    )
    valid_df = (
        lines_df[~is_cancelled]
        .drop_duplicates()
        .query("customer_id.notna() and quantity > 0 and price > 0")
    )
    for column in ("quantity", "price"):
        q1, q3 = np.percentile(valid_df[column], [25, 75])
        valid_df = valid_df[
            valid_df[column].between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
        ]
    return valid_df.assign(revenue=valid_df.quantity * valid_df.price)


def z_scores(values) -> np.ndarray:
    values = np.asarray(values, dtype=float)
    return (values - values.mean(axis=0)) / np.where(
        np.ptp(values, axis=0) > 0, values.std(axis=0), np.inf
    )


def pairwise_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.array([np.linalg.norm(a - point, axis=1) for point in b]).T


def cluster_means(points: np.ndarray, labels) -> np.ndarray:
    return pd.DataFrame(points).groupby(np.asarray(labels)).mean().to_numpy()


def sum_of_squares(points: np.ndarray, labels) -> float:
    df = pd.DataFrame(points)
    return float(
        ((df - df.groupby(np.asarray(labels)).transform("mean")) ** 2).to_numpy().sum()
    )


def best_kmeans_inertia(points: np.ndarray, k: int, n_init: int = 10) -> float:
    rng, inertias = np.random.default_rng(7), []
    for _ in range(n_init):
        centroids = points[rng.integers(len(points), size=1)]
        while len(centroids) < k:
            squared_distances = pairwise_distances(points, centroids).min(axis=1) ** 2
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=squared_distances / squared_distances.sum()),
                ]
            )
        labels = None
        while not np.array_equal(
            labels, labels := pairwise_distances(points, centroids).argmin(axis=1)
        ):
            centroids = cluster_means(points, labels)
        inertias.append(sum_of_squares(points, labels))
    return min(inertias)


def silhouette_scores(points: np.ndarray, labels) -> np.ndarray:
    cluster_ids = np.unique(np.asarray(labels), return_inverse=True)[1]
    sizes, scores = np.bincount(cluster_ids), []
    for point, cluster_id in zip(points, cluster_ids):
        distance_sums = np.bincount(cluster_ids, np.linalg.norm(points - point, axis=1))
        a = distance_sums[cluster_id] / max(sizes[cluster_id] - 1, 1)
        b = np.delete(distance_sums / sizes, cluster_id).min()
        scores.append(
            0.0 if sizes[cluster_id] == 1 or max(a, b) == 0 else (b - a) / max(a, b)
        )
    return np.array(scores)


def ward(
    points: np.ndarray, clusters: list[list[int]], until: int = 1
) -> tuple[list[tuple], list[list[int]]]:
    """Merge clusters of row indices by exhaustive Ward linkage. Return the merges and the remaining clusters."""
    clusters, merges = sorted(clusters), []

    def ward_distance(a: list[int], b: list[int]) -> float:
        centroid_distance = np.linalg.norm(
            points[a].mean(axis=0) - points[b].mean(axis=0)
        )
        return float(
            np.sqrt(2 * len(a) * len(b) / (len(a) + len(b))) * centroid_distance
        )

    while len(clusters) > until:
        a, b = min(combinations(clusters, 2), key=lambda pair: ward_distance(*pair))
        merges.append((a[0], b[0], ward_distance(a, b), len(a + b)))
        clusters = sorted(
            [cluster for cluster in clusters if cluster not in (a, b)] + [sorted(a + b)]
        )
    return merges, clusters


def ward_sum_of_squares(points: np.ndarray, n_clusters: int) -> float:
    """Return the within-cluster sum of squares of exact Ward clustering, using Lance-Williams distance updates.

    Uses the nearest-neighbour chain algorithm: mutual nearest neighbours can be merged in any order, and the
    lowest-cost merges define the dendrogram cut.
    """
    cost = pairwise_distances(points, points).T ** 2 / 2
    sizes = np.ones(len(points))
    merge_costs = []
    chain = [0]
    np.fill_diagonal(cost, np.inf)
    while len(merge_costs) < len(points) - 1:
        if len(chain) < 2 or cost[chain[-1]].min() < cost[chain[-1], chain[-2]]:
            chain.append(cost[chain[-1]].argmin())
            continue
        a, b = chain.pop(), chain.pop()
        merge_costs.append(cost[a, b])
        weighted_costs = (
            (sizes + sizes[a]) * cost[a]
            + (sizes + sizes[b]) * cost[b]
            - sizes * cost[a, b]
        )
        cost[a] = cost[:, a] = weighted_costs / (sizes + sizes[a] + sizes[b])
        cost[b] = cost[:, b] = np.inf
        sizes[a] += sizes[b]
        chain = chain or [a]
    return sum(sorted(merge_costs)[: len(points) - n_clusters])


def adjusted_rand(a, b) -> float:
    a, b, pair_indices = np.asarray(a), np.asarray(b), np.triu_indices(len(a), 1)
    same_in_a = (a[:, None] == a)[pair_indices]
    same_in_b = (b[:, None] == b)[pair_indices]
    expected = same_in_a.sum() * same_in_b.mean()
    return float(
        ((same_in_a & same_in_b).sum() - expected)
        / ((same_in_a.sum() + same_in_b.sum()) / 2 - expected)
    )


def fit_predict_boosting(
    features: np.ndarray,
    target: np.ndarray,
    n_trees: int,
    max_depth: int,
    learning_rate: float,
    min_leaf_size: int,
) -> np.ndarray:
    """Fit gradient-boosted trees with an exhaustive split search and return the training-set predictions."""

    def fit_predict_tree(
        node_mask: np.ndarray, residual: np.ndarray, remaining_depth: int
    ) -> np.ndarray:
        left_masks = [
            node_mask & (column <= value)
            for column in features.T
            for value in np.unique(column[node_mask])
        ]
        splits = [
            (left, node_mask & ~left)
            for left in left_masks
            if min_leaf_size <= left.sum() <= node_mask.sum() - min_leaf_size
        ]
        if not remaining_depth or not splits:
            return node_mask * residual[node_mask].mean()
        best_split = min(
            splits,
            key=lambda split: sum(
                child.sum() * residual[child].var() for child in split
            ),
        )
        return sum(
            fit_predict_tree(child, residual, remaining_depth - 1)
            for child in best_split
        )

    predictions = np.full(len(target), target.mean())
    for _ in range(n_trees):
        predictions += learning_rate * fit_predict_tree(
            np.ones(len(target), dtype=bool), target - predictions, max_depth
        )
    return predictions
