"""Distributions of numeric columns and correlations between them."""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.numeric import coalesce_zero, pearson, percent
from tillwise.operators.frames import (
    fill_missing_categories,
    alias_columns,
    explode_rows,
)
from tillwise.operators.outliers import ANOMALY_Z_THRESHOLD, box_stats
from tillwise.operators.quantiles import exact_quantiles
from tillwise.sources.storage import checkpoint

LINE_MEASURES = ("quantity", "price", "revenue")

MIN_DENSITY = 1e-12
# Beyond this many bandwidths, the Gaussian kernel weight is under 1e-31, far below MIN_DENSITY.
KERNEL_CUTOFF = 12


class Distributions:
    """Distribution statistics for numeric columns, computed from a single pass over the table.

    Only a frequency table (``rows`` per ``column_name`` and non-null ``value``) is checkpointed.
    All reports are exact.
    """

    def __init__(self, df: DataFrame, columns: Sequence[str] = LINE_MEASURES):
        self._columns = columns
        value_cols = alias_columns(
            **{name: F.col(name).cast("double") for name in columns}
        )
        self._counts = checkpoint(
            df.unpivot([], value_cols, "column_name", "value")
            .dropna()
            .groupBy("column_name", "value")
            .agg(F.count("*").alias("rows"))
        )

    def _beside(self, column_stats: DataFrame) -> DataFrame:
        """Broadcast join ``column_stats`` to the value counts on ``column_name``."""
        return self._counts.join(F.broadcast(column_stats), "column_name")

    def _locations(self) -> DataFrame:
        return self._counts.groupBy("column_name").agg(
            F.sum("rows").alias("n"),
            F.expr(
                "if(count(*) = 1, max(value), sum(value * rows) / sum(rows)) AS mean"
            ),
            F.min("value").alias("minimum"),
            F.max("value").alias("maximum"),
        )

    def _moments(self) -> DataFrame:
        """Return location statistics, central moments ``m2`` to ``m4`` and the sample standard deviation ``sd``."""
        location_stats = self._locations()
        central_moments = [
            F.expr(f"sum(rows * pow(value - mean, {k})) / n AS m{k}") for k in (2, 3, 4)
        ]
        moments = (
            self._beside(location_stats)
            .groupBy(*location_stats.columns)
            .agg(*central_moments)
        )
        return moments.withColumn("sd", F.expr("sqrt(try_divide(m2 * n, n - 1))"))

    def descriptive_stats(self) -> DataFrame:
        """Return location, spread and shape statistics per column. Skewness and excess kurtosis are bias-corrected."""
        n = F.col("n").cast("double")
        g1 = F.expr("m3 / pow(m2, 1.5)")
        g2 = F.expr("m4 / (m2 * m2) - 3")

        def guard_shape_stat(min_rows: int, statistic: Column) -> Column:
            return F.when(
                n >= min_rows, F.when(F.col("m2") == 0, 0.0).otherwise(statistic)
            )

        stats = self._moments().join(
            exact_quantiles(self._counts, ["column_name"]).drop("n"), "column_name"
        )
        stats = stats.select(
            *(
                "column_name",
                "n",
                "mean",
                "sd",
                "minimum",
                "q1",
                "median",
                "q3",
                "maximum",
            ),
            percent("sd", "mean").alias("cv_pct"),
            guard_shape_stat(3, g1 * F.sqrt(n * (n - 1)) / (n - 2)).alias("skewness"),
            guard_shape_stat(
                4, ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3))
            ).alias("kurtosis"),
        )
        return fill_missing_categories(
            stats, zip(self._columns), "column_name string"
        ).fillna({"n": 0})

    def describe(self) -> DataFrame:
        """Return the count, mean, sample standard deviation, min, max and quartiles per column."""
        return self.descriptive_stats().drop("cv_pct", "skewness", "kurtosis")

    def anomaly_summary(
        self, column: str = "revenue", z_threshold: float = ANOMALY_Z_THRESHOLD
    ) -> DataFrame:
        """Compute the equivalent of ``outliers.anomaly_summary`` without rescanning the table."""
        thresholds = self._moments().selectExpr(
            "column_name", f"mean + {z_threshold!r}D * sd AS threshold"
        )
        anomaly_count = coalesce_zero(
            F.sum(F.when(F.col("value") > F.col("threshold"), F.col("rows")))
        )
        metrics = alias_columns(
            threshold=F.max("threshold"),
            anomalies=anomaly_count,
            anomaly_pct=percent(anomaly_count, F.sum("rows")),
        )
        return (
            self._beside(thresholds)
            .filter(F.col("column_name") == column)
            .agg(*metrics)
        )

    def box_stats(self) -> DataFrame:
        """Return the quartiles, whiskers and outlier count per column."""
        return box_stats(self._counts, ["column_name"])

    def histograms(self, num_bins: int = 50) -> DataFrame:
        """Return an equal-width histogram from min to max for each column.

        Empty bins are included, and the last bin includes its upper edge.
        """
        ranges = self._locations().selectExpr(
            "column_name",
            "mean AS column_mean",
            "if(minimum < maximum, minimum, minimum - 0.5D) AS lo",
            "if(minimum < maximum, maximum, maximum + 0.5D) AS hi",
        )
        bin_index = F.expr(
            f"least(int(floor((value - lo) * {num_bins} / (hi - lo))), {num_bins - 1}) AS bin"
        )
        bin_counts = (
            self._beside(ranges)
            .groupBy("column_name", bin_index)
            .agg(F.sum("rows").alias("rows"))
        )
        all_bins = ranges.selectExpr(
            "*", f"explode(sequence(0, {num_bins - 1})) AS bin"
        )
        return all_bins.join(bin_counts, ["column_name", "bin"], "left").selectExpr(
            "column_name",
            "bin",
            f"lo + bin * (hi - lo) / {num_bins} AS lower_edge",
            f"lo + (bin + 1) * (hi - lo) / {num_bins} AS upper_edge",
            "coalesce(rows, 0) AS rows",
            "column_mean",
        )

    def densities(self, num_points: int = 200) -> DataFrame:
        """Return a Gaussian kernel density estimate per column, using Scott's rule for the bandwidth.

        The evaluation grid extends three bandwidths beyond the data range.
        """
        grid_params = checkpoint(
            self._moments()
            .filter("minimum < maximum")
            .withColumn("h", F.expr("sd * pow(n, -0.2D)"))
            .selectExpr(
                *("column_name", "n", "h"),
                "minimum - 3 * h AS start",
                f"(maximum - minimum + 6 * h) / {num_points - 1} AS step",
            )
        )
        first_point_sql = (
            f"greatest(int(floor((value - {KERNEL_CUTOFF} * h - start) / step)), 0)"
        )
        last_point_sql = f"least(int(ceil((value + {KERNEL_CUTOFF} * h - start) / step)), {num_points - 1})"
        kernel_sums = (
            self._beside(grid_params)
            .selectExpr(
                "*", f"explode(sequence({first_point_sql}, {last_point_sql})) AS point"
            )
            .groupBy("column_name", "point")
            .agg(
                F.expr(
                    "sum(rows * exp(-pow((start + point * step - value) / h, 2) / 2)) AS mass"
                )
            )
        )
        density = F.col("mass") / (F.col("n") * F.col("h") * math.sqrt(2 * math.pi))
        grid_points = grid_params.selectExpr(
            "*", f"explode(sequence(0, {num_points - 1})) AS point"
        )
        return grid_points.join(kernel_sums, ["column_name", "point"], "left").select(
            "column_name",
            "point",
            F.expr("start + point * step AS x"),
            F.when(density >= MIN_DENSITY, density).otherwise(0.0).alias("density"),
        )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's ``r`` for every ordered pair of ``columns`` in a single pass.

    Rows with a missing value in any of the columns are excluded.
    """
    upper_triangle = [
        {"a": F.lit(a), "b": F.lit(b), "r": pearson(a, b)}
        for a, b in combinations_with_replacement(columns, 2)
    ]
    symmetric_pairs = F.explode(
        F.array_distinct(F.array(F.array("a", "b"), F.array("b", "a")))
    )
    complete_rows = df.selectExpr(
        *(f"double(`{name}`) AS `{name}`" for name in columns)
    ).dropna()
    correlations = complete_rows.agg(explode_rows(*upper_triangle)).withColumn(
        "pair", symmetric_pairs
    )
    return correlations.selectExpr("pair[0] AS column_a", "pair[1] AS column_b", "r")
