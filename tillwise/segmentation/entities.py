"""Segmentation entity types, with their features, outlier handling and segment names."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.cleaning import keep_positive
from tillwise.operators.markets import COUNTRY_FEATURES, country_features
from tillwise.operators.rfm import RFM_COLUMNS, customer_rfm, product_rfm
from tillwise.operators.statistics import Distributions
from tillwise.segmentation.scaling import Scaling, flag_outliers, scaled_column_names
from tillwise.segmentation.summary import GridSummary
from tillwise.segmentation.sweep import MAX_K, MAX_SILHOUETTE_K
from tillwise.segmentation.ward import MAX_LOST_VARIANCE_SHARE, WardTree
from tillwise.sources.storage import checkpoint


@dataclass(frozen=True)
class Entity:
    """Segmentation configuration for one entity type.

    ``segments`` holds (name, feature) pairs. Each name is assigned, in order, to the unnamed cluster
    with the highest mean for that feature.

    ``max_hidden_share`` is the maximum share of variance the grid summary may lose; 0 disables the grid approximation.
    """

    name: str
    key: str
    measure: Callable[[DataFrame], DataFrame]
    features: tuple[str, ...]
    segments: tuple[tuple[str, str], ...]
    removes_outliers: bool = False
    largest_scored_k: int = MAX_SILHOUETTE_K
    max_hidden_share: float = MAX_LOST_VARIANCE_SHARE

    @property
    def k(self) -> int:
        return len(self.segments)

    def with_k(self, k: int | None) -> "Entity":
        """Return this entity configured for ``k`` clusters.

        The business segment names apply only to the original k. For any other k, segments are numbered by rank.
        """
        if k in (None, self.k):
            return self
        if k < 1:
            raise ValueError(f"The number of {self.name} clusters must be at least 1")
        _, ranking_feature = self.segments[-1]
        return replace(
            self,
            segments=tuple(
                (f"Segment {rank}", ranking_feature) for rank in range(1, k + 1)
            ),
        )

    def name_clusters(self, means: np.ndarray) -> list[str]:
        """Return a segment name for each cluster, based on its feature means rather than its cluster ID."""
        names: dict[int, str] = {}
        for name, feature in self.segments[: len(means)]:
            feature_means = means[:, self.features.index(feature)]
            names[
                max(
                    (c for c in range(len(means)) if c not in names),
                    key=feature_means.item,
                )
            ] = name
        return [names[cluster] for cluster in range(len(means))]


def customer_features(lines: DataFrame) -> DataFrame:
    return customer_rfm(keep_positive(lines, ["quantity"]), offset_days=0)


CUSTOMERS = Entity(
    name="customer",
    key="customer_id",
    measure=customer_features,
    features=RFM_COLUMNS,
    segments=(
        ("Lapsed / At-Risk", "recency"),
        ("Loyal High-Value", "monetary"),
        ("Active Regular", "monetary"),
        ("Occasional Buyers", "monetary"),
    ),
    removes_outliers=True,
)
PRODUCTS = Entity(
    name="product",
    key="description",
    measure=product_rfm,
    features=RFM_COLUMNS,
    segments=(
        ("High-Demand", "frequency"),
        ("Steady Mid-Tier", "frequency"),
        ("Low-Demand", "frequency"),
    ),
)
COUNTRIES = Entity(
    name="country",
    key="country",
    measure=country_features,
    features=COUNTRY_FEATURES,
    segments=(
        ("Core Market", "revenue"),
        ("Growth Markets", "revenue"),
        ("Developing / Low-Activity", "revenue"),
    ),
    largest_scored_k=MAX_K,
    max_hidden_share=0.0,
)
ENTITIES = (CUSTOMERS, PRODUCTS, COUNTRIES)


class FeatureSpace:
    """Entity features, computed once from the input lines, then checkpointed and standardized.

    ``table`` contains every entity with its features, ``is_outlier`` and the z-score columns listed in ``axes``.
    Outliers are excluded when fitting the scaler, have null z-scores and are omitted from ``points``.
    """

    def __init__(self, lines: DataFrame, entity: Entity):
        self.entity = entity
        self.axes = scaled_column_names(entity.features)
        features_df = checkpoint(
            entity.measure(lines).select(entity.key, *entity.features)
        )
        if entity.removes_outliers:
            flagged_df = flag_outliers(features_df, entity.features)
        else:
            flagged_df = features_df.withColumn("is_outlier", F.lit(False))
        is_inlier = ~F.col("is_outlier")
        self.scaling = Scaling.fit(flagged_df.filter(is_inlier), entity.features)
        self.points = flagged_df.filter(is_inlier).withColumns(self.scaling.z_scores())
        self.table = flagged_df.withColumns(
            {
                column: F.when(is_inlier, z)
                for column, z in self.scaling.z_scores().items()
            }
        )

    @cached_property
    def tree(self) -> WardTree:
        return WardTree.grow(self.points, self.axes, self.entity.max_hidden_share)

    @property
    def summary(self) -> GridSummary:
        return self.tree.summary

    def describe_scaled(self) -> DataFrame:
        """Return count, mean, sample stddev, min, max and quartiles per standardized ``feature``, to two decimals."""
        features = self.entity.features
        stats_df = (
            Distributions(self.points.select(*self.axes).toDF(*features), features)
            .describe()
            .filter("n > 0")
        )
        rounded_columns = [
            F.bround(name, 2).alias(name) for name in stats_df.columns[2:]
        ]
        return stats_df.select(
            F.col("column_name").alias("feature"), "n", *rounded_columns
        )
