"""A fitted segmentation model that can be saved and used to score new entities."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators.frames import collect_at_most, create_literal_table
from tillwise.schema import InsufficientDataError
from tillwise.segmentation.entities import FeatureSpace
from tillwise.segmentation.kmeans import KMeansFit, fit_kmeans, nearest_centroid
from tillwise.segmentation.scaling import Scaling

_MAX_MODEL_SEGMENTS = 1000
_MODEL_SCHEMA = (
    "cluster int, segment string, centre array<double>, "
    "features array<string>, means array<double>, deviations array<double>"
)


@dataclass(frozen=True)
class SegmentModel:
    """Fitted scaling parameters, plus the standardized centroid and segment name of each cluster."""

    scaling: Scaling
    centres: np.ndarray
    names: list[str]

    @classmethod
    def fit(cls, feature_space: FeatureSpace) -> "SegmentModel":
        k = feature_space.entity.k
        return cls.from_clusters(
            feature_space,
            fit_kmeans(feature_space.points, feature_space.summary, [k])[k],
        )

    @classmethod
    def from_clusters(
        cls, feature_space: FeatureSpace, fit: KMeansFit
    ) -> "SegmentModel":
        """Name the clusters and assign IDs in name order, so distance ties resolve to the name that sorts first."""
        names = feature_space.entity.name_clusters(fit.means)
        return cls(feature_space.scaling, fit.centres[np.argsort(names)], sorted(names))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        scaling_params = (
            self.scaling.features,
            self.scaling.means,
            self.scaling.deviations,
        )
        clusters = enumerate(zip(self.names, self.centres.tolist()))
        return create_literal_table(
            spark,
            [(cluster_id, *fields, *scaling_params) for cluster_id, fields in clusters],
            _MODEL_SCHEMA,
        )

    @classmethod
    def from_frame(cls, model_df: DataFrame) -> "SegmentModel":
        rows = sorted(
            collect_at_most(model_df, _MAX_MODEL_SEGMENTS, "segments"),
            key=lambda row: row.cluster,
        )
        if not rows:
            raise InsufficientDataError(
                "The stored model has no segments; it was fitted on no entities"
            )
        scaling = Scaling(
            tuple(rows[0].features), tuple(rows[0].means), tuple(rows[0].deviations)
        )
        return cls(
            scaling,
            np.array([row.centre for row in rows]),
            [row.segment for row in rows],
        )

    def score(self, entities_df: DataFrame) -> DataFrame:
        """Add the nearest ``cluster``, its ``segment`` name, the ``distance`` to it and its unscaled centroid."""
        scaling = self.scaling
        z_scores = self.scaling.z_scores()
        unscaled_centroids = self.centres * scaling.deviations + scaling.means
        assigned_df = entities_df.withColumns(z_scores).withColumn(
            "nearest", nearest_centroid(list(z_scores), self.centres)
        )

        def lookup_by_cluster(values: list, data_type: str) -> Column:
            return F.get(F.lit(values), "nearest.index").cast(data_type)

        centroids_by_feature = zip(scaling.features, unscaled_centroids.T.tolist())
        return assigned_df.select(
            *entities_df.columns,
            F.col("nearest.index").alias("cluster"),
            lookup_by_cluster(self.names, "string").alias("segment"),
            F.sqrt("nearest.squared_distance").alias("distance"),
            *(
                lookup_by_cluster(values, "double").alias(f"centre_{name}")
                for name, values in centroids_by_feature
            ),
        )
