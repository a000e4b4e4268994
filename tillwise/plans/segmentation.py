"""Segmentation jobs: labeled k-means segments, with diagnostics for the choice of k and cluster structure."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.calendar import month_start
from tillwise.functions.numeric import stable_sum
from tillwise.operators.daily import filter_recent_lines
from tillwise.operators.products import top_keywords_per_group
from tillwise.operators.quality import validate_output
from tillwise.segmentation.entities import (
    COUNTRIES,
    CUSTOMERS,
    ENTITIES,
    PRODUCTS,
    Entity,
    FeatureSpace,
)
from tillwise.segmentation.kmeans import fit_kmeans
from tillwise.segmentation.labelings import adjusted_rand, cluster_profile, member_list
from tillwise.segmentation.model import SegmentModel
from tillwise.segmentation.pca import principal_components
from tillwise.segmentation.sweep import k_sweep, candidate_k_values
from tillwise.segmentation.ward import DENDROGRAM_LEAVES
from tillwise.session import run_concurrently
from tillwise.sources.storage import checkpoint_as_parquet
from tillwise.sources.tables import Tables, run_in_parallel, write_table, write_tables

SEGMENT_COLUMNS = ("cluster", "segment")


def _write(entity: Entity, tables: Tables, output: str) -> Tables:
    return write_tables(
        {f"{entity.name}_{name}": table for name, table in tables.items()}, output
    )


def _build_ward_reports(space: FeatureSpace, segments: DataFrame) -> Tables:
    entity, tree = space.entity, space.tree
    return {
        "ward_agreement": adjusted_rand(segments, "cluster", "ward_cluster"),
        "ward_profiles": cluster_profile(segments, ["ward_cluster"], entity.features),
        "dendrogram": tree.dendrogram(
            segments.sparkSession, entity.features, DENDROGRAM_LEAVES, entity.k
        ),
    }


def _segment(
    lines: DataFrame,
    entity: Entity,
    output: str,
    cross_check: bool,
    further_reports: Callable[[DataFrame], Tables],
) -> Tables:
    """Fit, assign and profile segments for one entity type. Table names are prefixed with the entity name."""
    spark = lines.sparkSession
    space = FeatureSpace(lines, entity)
    k_values = candidate_k_values(space.summary)
    fits_by_k = fit_kmeans(space.points, space.summary, sorted({*k_values, entity.k}))
    model = SegmentModel.from_clusters(space, fits_by_k[entity.k])

    def write_model_and_diagnostics() -> Tables:
        sweep = k_sweep(
            space.points,
            space.summary,
            {k: fits_by_k[k] for k in k_values},
            entity.features,
            entity.largest_scored_k,
        )
        tables = {
            "k_sweep": sweep,
            "model": model.to_frame(spark),
            "grid": space.tree.accuracy(spark),
        }
        return _write(entity, tables, output)

    def assign_segments() -> Tables:
        labeled = model.score(space.points).select(
            *space.points.columns, *SEGMENT_COLUMNS
        )
        labeled = labeled.withColumns(principal_components(space.points, space.axes))
        if cross_check:
            labeled = space.tree.label(labeled, ward_cluster=entity.k)
        with_outliers = labeled.unionByName(
            space.table.filter("is_outlier"), allowMissingColumns=True
        )
        segments = write_table(with_outliers, output, f"{entity.name}_segments")

        reports = {
            "profiles": cluster_profile(segments, SEGMENT_COLUMNS, entity.features)
        } | further_reports(segments)
        if cross_check:
            reports |= _build_ward_reports(space, segments)
        return {f"{entity.name}_segments": segments} | _write(entity, reports, output)

    return run_in_parallel(spark, assign_segments, write_model_and_diagnostics)


def segment_customers(lines: DataFrame, output: str, k: int | None = None) -> Tables:
    """Build ``k`` RFM segments (default 4), excluding outliers, and cross-check them with Ward clustering."""

    def build_outlier_report(segments: DataFrame) -> Tables:
        return {
            "outliers": segments.filter("is_outlier").select(
                CUSTOMERS.key, *CUSTOMERS.features
            )
        }

    return run_in_parallel(
        lines.sparkSession,
        lambda: _segment(
            lines,
            CUSTOMERS.with_k(k),
            output,
            cross_check=True,
            further_reports=build_outlier_report,
        ),
        lambda: write_tables({"input_quality": validate_output(lines)}, output),
    )


def segment_products(lines: DataFrame, output: str, k: int | None = None) -> Tables:
    """Group product descriptions into ``k`` demand segments (default 3) and report each segment's top keywords."""

    def build_keyword_report(segments: DataFrame) -> Tables:
        return {"keywords": top_keywords_per_group(segments, "segment")}

    return _segment(
        lines,
        PRODUCTS.with_k(k),
        output,
        cross_check=False,
        further_reports=build_keyword_report,
    )


def segment_countries(lines: DataFrame, output: str, k: int | None = None) -> Tables:
    """Build ``k`` market segments (default 3) from six service features, with member lists and a Ward cross-check."""

    def build_profiles_with_members(segments: DataFrame) -> Tables:
        members = member_list("country").alias("countries")
        return {
            "profiles": cluster_profile(
                segments, SEGMENT_COLUMNS, COUNTRIES.features, members
            )
        }

    return _segment(
        lines,
        COUNTRIES.with_k(k),
        output,
        cross_check=True,
        further_reports=build_profiles_with_members,
    )


def run_segmentation(
    lines: DataFrame,
    output: str,
    customer_k: int | None = None,
    product_k: int | None = None,
    country_k: int | None = None,
) -> Tables:
    """Run all three segmentations in parallel and union their profiles into ``segment_profiles``."""
    k_by_job = {
        segment_customers: customer_k,
        segment_products: product_k,
        segment_countries: country_k,
    }
    tables = run_in_parallel(
        lines.sparkSession,
        *(partial(job, lines, output, k) for job, k in k_by_job.items()),
    )
    metric_columns = {
        "customer": ("frequency", "monetary"),
        "product": ("frequency", "monetary"),
        "country": ("num_orders", "revenue"),
    }
    profiles = [
        tables[f"{entity}_profiles"].selectExpr(
            *(f"'{entity}' AS entity", "segment", "members", "share_pct"),
            *(
                f"mean_{orders_col} AS mean_orders",
                f"mean_{revenue_col} AS mean_revenue",
            ),
        )
        for entity, (orders_col, revenue_col) in metric_columns.items()
    ]
    return tables | write_tables(
        {"segment_profiles": reduce(DataFrame.union, profiles)}, output
    )


def _build_segment_lookup(lines: DataFrame, entity: Entity) -> DataFrame:
    """Return a checkpointed lookup table from the entity key to ``<entity>_segment``."""
    space = FeatureSpace(lines, entity)
    segment_col = f"{entity.name}_segment"
    labeled = (
        SegmentModel.fit(space)
        .score(space.points)
        .select(entity.key, F.col("segment").alias(segment_col))
    )
    return checkpoint_as_parquet(
        labeled.union(
            space.table.filter("is_outlier").select(entity.key, F.lit("Outlier"))
        ),
        segment_col,
    )


def sales_by_segment(lines: DataFrame) -> DataFrame:
    """Aggregate monthly sales by customer, product and country segment. Null keys map to ``Unknown``.

    Spark broadcasts small lookup tables. For larger ones, adaptive query execution splits skewed partitions.
    """
    labeled = lines
    for lookup in run_concurrently(
        lines.sparkSession,
        *(partial(_build_segment_lookup, lines, entity) for entity in ENTITIES),
    ):
        labeled = labeled.join(lookup, lookup.columns[0], "left")
    segment_cols = [f"{entity.name}_segment" for entity in ENTITIES]
    return (
        labeled.fillna("Unknown", segment_cols)
        .groupBy(month_start("invoice_ts").alias("month_start"), *segment_cols)
        .agg(
            F.count("*").alias("lines"),
            F.sum("quantity").alias("units"),
            stable_sum("revenue").alias("revenue"),
            F.count_distinct("invoice").alias("orders"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )


def fit_customer_segments(lines: DataFrame, output: str, days: int = 365) -> DataFrame:
    """Fit the customer segment model on the last ``days`` days of ``lines``, then save and return it."""
    model = SegmentModel.fit(FeatureSpace(filter_recent_lines(lines, days), CUSTOMERS))
    return write_table(model.to_frame(lines.sparkSession), output, "customer_model")


def score_customers(stored_model: DataFrame, rfm: DataFrame) -> DataFrame:
    """Assign customers to segments using a saved model, without refitting. Rows with null recency are dropped."""
    return (
        SegmentModel.from_frame(stored_model)
        .score(rfm.filter("recency IS NOT NULL"))
        .drop("cluster")
    )
