"""Z-score standardization using the population standard deviation, where MLlib's scaler uses the sample one."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.numeric import coalesce_zero, is_non_constant

OUTLIER_Z_THRESHOLD = 3.0


def scaled_column_names(features: Sequence[str]) -> list[str]:
    return [f"{name}_z" for name in features]


@dataclass(frozen=True)
class Scaling:
    """Mean and standard deviation of each feature. A constant feature has standard deviation 0 and scales to 0."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    deviations: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "Scaling":
        means, stddevs = df.agg(
            F.array(*(coalesce_zero(F.avg(name)) for name in features)),
            F.array(
                *(
                    F.when(is_non_constant(name), F.stddev_pop(name)).otherwise(0.0)
                    for name in features
                )
            ),
        ).first()
        return cls(tuple(features), tuple(means), tuple(stddevs))

    def z_scores(self) -> dict[str, Column]:
        scores = [
            (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, mean, stddev in zip(self.features, self.means, self.deviations)
        ]
        return dict(zip(scaled_column_names(self.features), scores))


def standardize(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the z-score of each feature as ``<feature>_z``."""
    return df.withColumns(Scaling.fit(df, features).z_scores())


def flag_outliers(
    df: DataFrame, features: Sequence[str], threshold: float = OUTLIER_Z_THRESHOLD
) -> DataFrame:
    """Add ``is_outlier``, true when any feature's absolute z-score is at least ``threshold``."""
    z_scores = Scaling.fit(df, features).z_scores().values()
    return df.withColumn(
        "is_outlier", F.array_max(F.array(*map(F.abs, z_scores))) >= threshold
    )
