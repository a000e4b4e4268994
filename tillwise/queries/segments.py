"""Queries for customer, product and country segmentation and cluster evaluation."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.operators.products import top_keywords_per_group
from tillwise.operators.rfm import RFM_COLUMNS
from tillwise.plans import segmentation
from tillwise.plans.segmentation import SEGMENT_COLUMNS
from tillwise.queries import shared_sql as sql
from tillwise.queries.customers import raw_to_customer_rfm
from tillwise.segmentation.entities import (
    COUNTRIES,
    CUSTOMERS,
    ENTITIES,
    PRODUCTS,
    Entity,
    FeatureSpace,
    customer_features,
)
from tillwise.segmentation.kmeans import fit_kmeans
from tillwise.segmentation.labelings import adjusted_rand, cluster_profile, member_list
from tillwise.segmentation.model import SegmentModel
from tillwise.segmentation.pca import principal_components
from tillwise.segmentation.silhouette import silhouette_by_label
from tillwise.segmentation.summary import build_grid_summary
from tillwise.segmentation.sweep import k_sweep, candidate_k_values
from tillwise.segmentation.ward import DENDROGRAM_LEAVES, WardTree
from tillwise.session import run_concurrently
from tillwise.sources.storage import checkpoint, new_checkpoint_path
from tillwise.sources.tables import ledger_lines, read_table, write_table


def _build_feature_space(
    spark: SparkSession, data_dir: str, entity: Entity
) -> FeatureSpace:
    return FeatureSpace(ledger_lines(spark, data_dir), entity)


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the customer segmentation and return each customer's segment. Outliers are left unassigned."""
    tables = segmentation.segment_customers(
        ledger_lines(spark, data_dir), new_checkpoint_path(spark, "segments")
    )
    return tables["customer_segments"].select(
        "customer_id", *RFM_COLUMNS, "is_outlier", *SEGMENT_COLUMNS
    )


def segment_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the product segmentation and return the demand segment for each product description."""
    tables = segmentation.segment_products(
        ledger_lines(spark, data_dir), new_checkpoint_path(spark, "segments")
    )
    return tables["product_segments"].select(
        "description", *RFM_COLUMNS, *SEGMENT_COLUMNS
    )


def segment_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the country segmentation and return each country's features and segment."""
    tables = segmentation.segment_countries(
        ledger_lines(spark, data_dir), new_checkpoint_path(spark, "segments")
    )
    return tables["country_segments"].select(
        "country", *COUNTRIES.features, *SEGMENT_COLUMNS
    )


def run_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three segmentations and return the profile of every segment."""
    tables = segmentation.run_segmentation(
        ledger_lines(spark, data_dir), new_checkpoint_path(spark, "segments")
    )
    return tables["segment_profiles"]


def segment_with_chosen_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cluster assignments using k=5 for customers, k=4 for products and k=2 for countries."""
    k_values = 5, 4, 2
    tables = segmentation.run_segmentation(
        ledger_lines(spark, data_dir), new_checkpoint_path(spark, "segments"), *k_values
    )
    assignment_dfs = [
        tables[f"{entity.name}_segments"].selectExpr(
            f"'{entity.name}' AS entity",
            f"string({entity.key}) AS member",
            f"{k} AS k",
            "is_outlier",
            "cluster",
        )
        for entity, k in zip(ENTITIES, k_values)
    ]
    return reduce(DataFrame.union, assignment_dfs)


def segment_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sales by customer segment, product demand segment and country segment."""
    return segmentation.sales_by_segment(ledger_lines(spark, data_dir))


def _union_entity_reports(
    spark: SparkSession, data_dir: str, report: Callable[[FeatureSpace], DataFrame]
) -> DataFrame:
    def build_report(entity: Entity) -> DataFrame:
        return report(_build_feature_space(spark, data_dir, entity)).select(
            F.lit(entity.name).alias("entity"), "*"
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(build_report, entity) for entity in ENTITIES)
        ),
    )


def clustering_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per entity type, the grid used for Ward clustering and silhouette scores and the variance it loses."""
    return _union_entity_reports(
        spark, data_dir, lambda space: space.tree.accuracy(spark)
    )


def product_segment_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most frequent description keywords in each demand segment."""
    space = _build_feature_space(spark, data_dir, PRODUCTS)
    return top_keywords_per_group(
        SegmentModel.fit(space).score(space.points), "segment"
    )


def scaled_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's RFM features and outlier flag, with z-scores computed over non-outliers only."""
    return _build_feature_space(spark, data_dir, CUSTOMERS).table


def _z_score_sql(name: str) -> str:
    return f"coalesce(({name} - avg({name}) OVER peers) / nullif(stddev_pop({name}) OVER peers, 0), 0)"


SCALED_CUSTOMER_FEATURES_SQL = f"""
    SELECT *, {", ".join(f"CASE WHEN NOT is_outlier THEN {_z_score_sql(name)} END AS {name}_z" for name in RFM_COLUMNS)}
    FROM (
        SELECT *, greatest({", ".join(f"abs({_z_score_sql(name)})" for name in RFM_COLUMNS)}) >= 3 AS is_outlier
        FROM ({sql.rfm()}) WINDOW peers AS ())
    WINDOW peers AS (PARTITION BY is_outlier)"""


def scaled_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for each standardized customer, product and country feature."""
    return _union_entity_reports(spark, data_dir, FeatureSpace.describe_scaled)


_CLUSTERING_INPUT_SQL = {
    CUSTOMERS: f"SELECT * FROM ({SCALED_CUSTOMER_FEATURES_SQL}) WHERE NOT is_outlier",
    PRODUCTS: sql.rfm("description"),
    COUNTRIES: sql.country_features("ledger_lines"),
}
_SCALED_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{entity.name}' AS entity, '{name}' AS feature, {_z_score_sql(name)} AS z FROM ({input_sql}) WINDOW peers AS ()"
    for entity, input_sql in _CLUSTERING_INPUT_SQL.items()
    for name in entity.features
)
SCALED_FEATURE_SUMMARY_SQL = f"""
    SELECT entity, feature, count(*) AS n, round_even(avg(z), 2) AS mean, round_even(stddev_samp(z), 2) AS sd,
        round_even(min(z), 2) AS minimum, round_even(quantile_cont(z, 0.25), 2) AS q1,
        round_even(quantile_cont(z, 0.5), 2) AS median, round_even(quantile_cont(z, 0.75), 2) AS q3,
        round_even(max(z), 2) AS maximum
    FROM ({_SCALED_VALUES_SQL}) GROUP BY 1, 2"""


def _k_sweep(space: FeatureSpace) -> DataFrame:
    models = fit_kmeans(space.points, space.summary, candidate_k_values(space.summary))
    return k_sweep(
        space.points,
        space.summary,
        models,
        space.entity.features,
        space.entity.largest_scored_k,
    )


def customer_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer clusters for k from 1 to 10, with the elbow curve, silhouette scores and best k."""
    return _k_sweep(_build_feature_space(spark, data_dir, CUSTOMERS))


def product_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product clusters for k from 1 to 10, with the elbow curve, silhouette scores and best k."""
    return _k_sweep(_build_feature_space(spark, data_dir, PRODUCTS))


def country_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return country clusters for k from 1 to 10, with the elbow curve, silhouette scores and best k."""
    return _k_sweep(_build_feature_space(spark, data_dir, COUNTRIES))


def _project_pca(space: FeatureSpace) -> DataFrame:
    components = principal_components(space.points, space.axes)
    return space.points.withColumns(components).select(space.entity.key, *components)


def customer_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the scaled customer features onto their first two principal components."""
    return _project_pca(_build_feature_space(spark, data_dir, CUSTOMERS))


def product_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the scaled product features onto their first two principal components."""
    return _project_pca(_build_feature_space(spark, data_dir, PRODUCTS))


def country_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the scaled country features onto their first two principal components."""
    return _project_pca(_build_feature_space(spark, data_dir, COUNTRIES))


def customer_ward_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut the Ward tree at 40 and at 4 clusters, write the 4-cluster profiles and return each customer's labels."""
    space = _build_feature_space(spark, data_dir, CUSTOMERS)
    labeled_df = space.tree.label(
        space.points, leaf=DENDROGRAM_LEAVES, cluster=CUSTOMERS.k
    )
    write_table(
        cluster_profile(labeled_df, ["cluster"], RFM_COLUMNS),
        new_checkpoint_path(spark, "ward"),
        "customer_ward_profiles",
    )
    return labeled_df.select("customer_id", "leaf", "cluster")


def customer_dendrogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer Ward dendrogram truncated to 40 leaves, with its merges and the 4-cluster cut."""
    return _build_feature_space(spark, data_dir, CUSTOMERS).tree.dendrogram(
        spark, RFM_COLUMNS, DENDROGRAM_LEAVES, CUSTOMERS.k
    )


def _build_country_ward_tree(space: FeatureSpace) -> WardTree:
    return WardTree(build_grid_summary(space.points, space.axes, ["country"]))


def country_ward_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact Ward linkage for countries."""
    return _build_country_ward_tree(
        _build_feature_space(spark, data_dir, COUNTRIES)
    ).linkage(spark)


def _assign_country_ward_clusters(space: FeatureSpace) -> DataFrame:
    """Assign each country a ``ward_cluster``, numbered from 1 by descending mean revenue."""
    labeled_df = _build_country_ward_tree(space).label(space.points, ward=COUNTRIES.k)
    cluster_window = Window.partitionBy("ward")
    sort_key = F.struct(
        -F.avg("revenue").over(cluster_window), F.min("country").over(cluster_window)
    )
    keyed_df = labeled_df.withColumn("standing", sort_key)
    return keyed_df.withColumn(
        "ward_cluster", F.dense_rank().over(Window.orderBy("standing"))
    )


def country_ward_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members and profiles of the three country Ward clusters, ranked by descending mean revenue."""
    labeled_df = _assign_country_ward_clusters(
        _build_feature_space(spark, data_dir, COUNTRIES)
    )
    profile_columns = ("revenue", "num_orders", "avg_basket_value")
    return cluster_profile(
        labeled_df,
        ["ward_cluster"],
        profile_columns,
        member_list("country").alias("countries"),
    ).select(
        F.col("ward_cluster").alias("cluster"),
        *("members", "countries", "mean_revenue"),
        F.col("mean_num_orders").alias("mean_orders"),
        F.col("mean_avg_basket_value").alias("mean_basket_value"),
    )


def _compare_with_kmeans(space: FeatureSpace, ward_df: DataFrame) -> DataFrame:
    """Return each point's k-means cluster and ``ward_cluster``, with the overall adjusted Rand index."""
    k = space.entity.k
    labels = ("kmeans_cluster", "ward_cluster")
    kmeans_cluster = fit_kmeans(space.points, space.summary, [k])[k].cluster()
    labeled_df = ward_df.withColumn("kmeans_cluster", kmeans_cluster).select(
        space.entity.key, *labels
    )
    return labeled_df.withColumn(
        "adjusted_rand",
        adjusted_rand(labeled_df, *labels).select("adjusted_rand").scalar(),
    )


def country_cluster_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's k-means and Ward cluster, with the overall adjusted Rand index."""
    space = _build_feature_space(spark, data_dir, COUNTRIES)
    return _compare_with_kmeans(space, _assign_country_ward_clusters(space))


def kmeans_ward_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's k-means and Ward cluster, with the overall adjusted Rand index."""
    space = _build_feature_space(spark, data_dir, CUSTOMERS)
    return _compare_with_kmeans(
        space, space.tree.label(space.points, ward_cluster=CUSTOMERS.k)
    )


def score_open_year_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the open year's customers with a segmentation model fitted on the last closed year."""
    model, rfm_df = run_concurrently(
        spark,
        lambda: segmentation.fit_customer_segments(
            ledger_lines(spark, data_dir), new_checkpoint_path(spark, "model")
        ),
        lambda: raw_to_customer_rfm(spark, data_dir),
    )
    return segmentation.score_customers(model, rfm_df)


def _join_account_tiers(customers: DataFrame, data_dir: str) -> DataFrame:
    tiers_df = read_table(customers.sparkSession, data_dir, "account_tiers").select(
        "customer_id", "sales_tier"
    )
    return customers.join(tiers_df.dropna(), "customer_id")


def tier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, share and mean RFM features of each manually maintained sales tier."""
    tiered_df = _join_account_tiers(
        customer_features(ledger_lines(spark, data_dir)), data_dir
    )
    return cluster_profile(tiered_df, ["sales_tier"], RFM_COLUMNS)


TIER_PROFILE_SQL = f"""
    SELECT sales_tier, count(*) AS members, 100 * count(*) / sum(count(*)) OVER () AS share_pct,
        avg(recency) AS mean_recency, avg(frequency) AS mean_frequency, avg(monetary) AS mean_monetary
    FROM ({sql.rfm()}) JOIN account_tiers USING (customer_id) WHERE sales_tier IS NOT NULL GROUP BY 1"""


def tier_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well the sales tiers separate customers, using the Euclidean silhouette score."""
    space = _build_feature_space(spark, data_dir, CUSTOMERS)
    tiered_df = checkpoint(
        _join_account_tiers(space.points, data_dir).select("sales_tier", *space.axes)
    )
    return silhouette_by_label(tiered_df, space.axes, "sales_tier", space.summary.width)


def tier_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the adjusted Rand index between sales tiers and mailing groups."""
    agreement_df = adjusted_rand(
        read_table(spark, data_dir, "account_tiers"), "sales_tier", "mailing_group"
    )
    return agreement_df.withColumnsRenamed(
        {"rows": "customers", "pairs_a": "pairs_tier", "pairs_b": "pairs_group"}
    )


def _pair_count_sql(labels: str) -> str:
    group_counts_sql = f"SELECT count(*) AS n FROM labeled GROUP BY {labels}"
    return (
        f"(SELECT coalesce(sum(n * (n - 1) // 2), 0)::BIGINT FROM ({group_counts_sql}))"
    )


TIER_AGREEMENT_SQL = f"""
    WITH labeled AS (SELECT * FROM account_tiers WHERE sales_tier IS NOT NULL AND mailing_group IS NOT NULL),
    pairs AS (
        SELECT count(*) AS customers, {_pair_count_sql("sales_tier, mailing_group")} AS pairs_both,
            {_pair_count_sql("sales_tier")} AS pairs_tier, {_pair_count_sql("mailing_group")} AS pairs_group
        FROM labeled)
    SELECT * EXCLUDE (e), coalesce((pairs_both - e) / nullif((pairs_tier + pairs_group) / 2 - e, 0), 1) AS adjusted_rand
    FROM (SELECT *, pairs_tier::DOUBLE * pairs_group / nullif(customers * (customers - 1) / 2, 0) AS e FROM pairs)"""
