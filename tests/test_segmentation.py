from collections import Counter
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.builders import write_tables, ledger, line, collect_sorted_rows
from tests.comparison import assert_same_table, run_sql
from tillwise.operators.frames import create_literal_table
from tillwise.operators.markets import COUNTRY_FEATURES
from tillwise.operators.products import STOP_WORDS
from tillwise.plans import segmentation
from tillwise.queries import segments as queries
from tillwise.queries import shared_sql
from tillwise.queries.cleaning import VALIDATE_CLEAN_OUTPUT_SQL
from tillwise.queries.customers import RAW_TO_CUSTOMER_RFM_SQL
from tillwise.segmentation import kmeans
from tillwise.segmentation.kmeans import fit_kmeans
from tillwise.segmentation.labelings import adjusted_rand
from tillwise.segmentation.scaling import standardize
from tillwise.segmentation.silhouette import silhouette_by_label
from tillwise.segmentation.summary import build_grid_summary
from tillwise.segmentation.ward import (
    MAX_LOST_VARIANCE_SHARE,
    WardTree,
    compute_ward_merges,
)
from tillwise.sources.tables import ledger_lines

RFM = ["recency", "frequency", "monetary"]
XYZ = ["x", "y", "z"]
COARSE = 0.5


def load_entity_features(data_dir: str, kind: str) -> tuple[pd.DataFrame, np.ndarray]:
    """Load the entities to segment, sorted by key, and their standardized features without using Spark."""
    sql, features = {
        "customer": (shared_sql.rfm(), RFM),
        "product": (shared_sql.rfm("description"), RFM),
        "country": (
            shared_sql.country_features("ledger_lines"),
            list(COUNTRY_FEATURES),
        ),
    }[kind]
    entities = run_sql(f"{sql} ORDER BY 1", data_dir).to_pandas()
    if kind == "customer":
        entities = entities[
            np.abs(brute_force.z_scores(entities[features])).max(axis=1) < 3
        ]
    return entities.reset_index(drop=True), brute_force.z_scores(entities[features])


def to_sorted_pandas(df) -> pd.DataFrame:
    return df.toPandas().sort_values(df.columns[0], ignore_index=True)


def partition(labels) -> list[list[int]]:
    return sorted(
        np.flatnonzero(np.asarray(labels) == label).tolist() for label in set(labels)
    )


def test_clustering_matches_hand_computed_values(spark):
    points = create_literal_table(
        spark,
        [(0.0, 0, 0), (1.0, 0, 0), (4.0, 1, 1), (6.0, 1, 2)],
        "x double, a int, b int",
    )
    summary = build_grid_summary(points, ["x"])
    assert collect_sorted_rows(standardize(points, ["x"]), "x_z")[0][
        0
    ] == pytest.approx(-2.75 / 2.3848, abs=1e-4)
    assert {
        k: fit.wcss for k, fit in fit_kmeans(points, summary, [1, 2, 9]).items()
    } == {1: 22.75, 2: 2.5, 9: 0}
    assert [merge.height for merge in WardTree(summary).merges] == pytest.approx(
        [1, 2, 6.3640], abs=1e-4
    )
    assert silhouette_by_label(
        points, ["x"], "a"
    ).first().overall_silhouette == pytest.approx(0.6537, abs=1e-4)
    assert collect_sorted_rows(adjusted_rand(points, "a", "b")) == [
        pytest.approx((4, 1, 2, 1, 0.5714), abs=1e-4)
    ]


@pytest.mark.parametrize(
    "labels", [[], [(0, 0)], [(0, 5)] * 3, [(0, 0), (1, 1), (None, 1)]]
)
def test_adjusted_rand_is_one_when_undefined(spark, labels):
    assert (
        adjusted_rand(create_literal_table(spark, labels, "a int, b int"), "a", "b")
        .first()
        .adjusted_rand
        == 1
    )


def test_silhouette_handles_singletons_duplicate_points_and_single_label(spark):
    rows = [
        (0.1, "a"),
        (0.1, "a"),
        (0.1, "a"),
        (0.1, "b"),
        (0.1, "b"),
        (9.0, "lone"),
        (5.0, None),
    ]
    points = create_literal_table(spark, rows, "x double, label string")
    assert collect_sorted_rows(silhouette_by_label(points, ["x"], "label")) == [
        ("a", 3, 0, 0),
        ("b", 2, 0, 0),
        ("lone", 1, 0, 0),
    ]
    assert collect_sorted_rows(
        silhouette_by_label(points.where("label = 'a'"), ["x"], "label")
    ) == [("a", 3, None, None)]


@settings(max_examples=40, deadline=None, derandomize=True, database=None)
@given(
    seed=st.integers(0, 2**32),
    copies=st.lists(st.integers(1, 4), min_size=1, max_size=12),
)
def test_weighted_ward_merges_match_brute_force(seed, copies):
    means = np.random.default_rng(seed).normal(size=(len(copies), 3))
    cell_ids = np.repeat(np.arange(len(copies)), copies)
    expected, _ = brute_force.ward(means[cell_ids], partition(cell_ids))
    merges = compute_ward_merges(means, np.array(copies, dtype=float))
    assert [merge[:4] for merge in merges] == [
        pytest.approx((cell_ids[a], cell_ids[b], h, n)) for a, b, h, n in expected
    ]


def test_ward_breaks_ties_by_lowest_index():
    merges = compute_ward_merges(
        np.array([[10.0], [0.0], [11.0], [1.0], [9.0]]), np.ones(5)
    )
    assert [merge[:2] for merge in merges] == [(0, 2), (1, 3), (0, 4), (0, 1)]


@pytest.fixture(scope="module")
def values() -> np.ndarray:
    """Generate far more points than the ``summary`` fixture has cells; a third are duplicates of one point."""
    return brute_force.z_scores(
        [*np.random.default_rng(5).gamma(2, size=(800, 3)), *[[1, 1, 1]] * 400]
    )


@pytest.fixture(scope="module")
def points(spark, values):
    rows = [(index, *point) for index, point in enumerate(values.tolist())]
    return create_literal_table(
        spark, rows, "id long, x double, y double, z double"
    ).repartition(4)


@pytest.fixture(scope="module")
def summary(points):
    return build_grid_summary(points, XYZ, width=COARSE)


def test_grid_summary_is_bounded_and_covers_all_points(summary):
    assert summary.hidden_squares > 0
    assert 100 < len(summary) < 450
    assert summary.weights.sum() == 1200


def test_kmeans_is_refined_on_all_points(points, summary, values):
    for k, fit in fit_kmeans(points, summary, [2, 4, 7]).items():
        labels = to_sorted_pandas(
            points.select("id", fit.cluster().alias("cluster"))
        ).cluster
        assert list(labels) == list(
            brute_force.pairwise_distances(values, fit.centres).argmin(axis=1)
        )
        assert list(fit.members) == list(np.bincount(labels))
        np.testing.assert_allclose(
            fit.centres, brute_force.cluster_means(values, labels), atol=0.01
        )
        assert fit.wcss <= 1.03 * brute_force.best_kmeans_inertia(values, k)


def test_kmeans_raises_when_not_converged(points, summary, monkeypatch):
    monkeypatch.setattr(kmeans, "MAX_PASSES", 1)
    with pytest.raises(ArithmeticError, match="did not converge"):
        fit_kmeans(points, summary, [7])


def test_grid_width_depends_on_distribution_not_row_count(points):
    tree = WardTree.grow(points, XYZ)
    replicated_tree = WardTree.grow(
        points.selectExpr("*", "explode(sequence(1, 10))"), XYZ
    )
    skewed_tree = WardTree.grow(
        points.selectExpr(*(f"if(id < 3, 20, {name} / 50) AS {name}" for name in XYZ)),
        XYZ,
    )
    assert (
        replicated_tree.summary.width == tree.summary.width > skewed_tree.summary.width
    )
    assert max(tree.hidden_share, skewed_tree.hidden_share) <= MAX_LOST_VARIANCE_SHARE


def test_kmeans_does_not_depend_on_partitioning(points, summary):
    repartitioned_df = points.repartition(7)
    refit = fit_kmeans(
        repartitioned_df, build_grid_summary(repartitioned_df, XYZ, width=COARSE), [4]
    )[4]
    np.testing.assert_allclose(
        refit.centres, fit_kmeans(points, summary, [4])[4].centres, atol=1e-12
    )


def test_ward_approximates_exact_tree(points, summary, values):
    leaves = to_sorted_pandas(WardTree(summary).label(points, leaf=40)).leaf
    assert set(leaves) == set(range(40))
    assert brute_force.sum_of_squares(
        values, leaves
    ) <= 1.15 * brute_force.ward_sum_of_squares(values, 40)


def test_silhouette_approximates_exact_score(points, values):
    labeled_df = points.selectExpr(
        "*", "CASE WHEN id < 2 THEN 9 ELSE int(x > 0) + int(y > 1) END AS label"
    )
    labels = to_sorted_pandas(labeled_df).label
    exact = pd.Series(brute_force.silhouette_scores(values, labels))
    scores = to_sorted_pandas(
        silhouette_by_label(labeled_df, XYZ, "label", width=COARSE)
    )
    np.testing.assert_allclose(
        scores.silhouette, exact.groupby(labels).mean(), atol=0.01
    )
    np.testing.assert_allclose(scores.overall_silhouette, exact.mean(), atol=0.01)


@pytest.fixture(scope="module")
def job(spark, tables, tmp_path_factory):
    return segmentation.run_segmentation(
        ledger_lines(spark, tables), str(tmp_path_factory.mktemp("segments"))
    )


@pytest.mark.parametrize(
    ("kind", "k"), [("customer", 4), ("product", 3), ("country", 3)]
)
def test_segments_are_converged_kmeans_clusters(job, tables, kind, k):
    entities, points = load_entity_features(tables, kind)
    segments = to_sorted_pandas(job[f"{kind}_segments"].where("NOT is_outlier"))
    assert list(segments.iloc[:, 0]) == list(entities.iloc[:, 0])
    assert set(segments.cluster) == set(range(k))
    assert brute_force.sum_of_squares(
        points, segments.cluster
    ) <= 1.01 * brute_force.best_kmeans_inertia(points, k)
    means = brute_force.cluster_means(points, segments.cluster)
    assert list(brute_force.pairwise_distances(points, means).argmin(axis=1)) == list(
        segments.cluster
    )

    profiles = job["segment_profiles"].where(f"entity = '{kind}'").toPandas()
    revenue = entities["revenue" if kind == "country" else "monetary"].sum()
    assert dict(zip(profiles.segment, profiles.members)) == dict(
        segments.segment.value_counts()
    )
    assert (
        profiles.share_pct.sum(),
        profiles.members @ profiles.mean_revenue,
    ) == pytest.approx((100, revenue))


def test_segment_names_match_profiles(job):
    def rank_segments(table: str, feature: str) -> list[str]:
        return [
            name
            for _, name in reversed(
                collect_sorted_rows(job[table], f"mean_{feature}", "segment")
            )
        ]

    assert rank_segments("customer_profiles", "recency")[0] == "Lapsed / At-Risk"
    by_spend = [
        name
        for name in rank_segments("customer_profiles", "monetary")
        if name != "Lapsed / At-Risk"
    ]
    assert by_spend == ["Loyal High-Value", "Active Regular", "Occasional Buyers"]
    assert rank_segments("product_profiles", "frequency") == [
        "High-Demand",
        "Steady Mid-Tier",
        "Low-Demand",
    ]
    assert rank_segments("country_profiles", "revenue") == [
        "Core Market",
        "Growth Markets",
        "Developing / Low-Activity",
    ]
    assert ("Core Market", "United Kingdom") in collect_sorted_rows(
        job["country_profiles"], "segment", "countries"
    )


def test_input_quality_matches_ledger_validation(job, tables):
    assert_same_table(
        job["input_quality"].toArrow(), run_sql(VALIDATE_CLEAN_OUTPUT_SQL, tables)
    )


@pytest.mark.parametrize(("kind", "k"), [("customer", 4), ("country", 3)])
def test_ward_profiles_and_agreement_match_output_labels(job, tables, kind, k):
    entities, points = load_entity_features(tables, kind)
    labels = to_sorted_pandas(job[f"{kind}_segments"].where("NOT is_outlier"))
    assert brute_force.sum_of_squares(
        points, labels.ward_cluster
    ) <= 1.1 * brute_force.ward_sum_of_squares(points, k)
    expected = brute_force.adjusted_rand(labels.cluster, labels.ward_cluster)
    assert job[f"{kind}_ward_agreement"].first().adjusted_rand == pytest.approx(
        expected
    )
    profiles = to_sorted_pandas(job[f"{kind}_ward_profiles"])
    features = RFM if kind == "customer" else list(COUNTRY_FEATURES)
    assert list(profiles.members) == list(np.bincount(labels.ward_cluster))
    np.testing.assert_allclose(
        profiles.filter(like="mean_"),
        entities[features].groupby(labels.ward_cluster).mean(),
    )


def test_each_entity_type_uses_configured_k(spark, tables):
    members = queries.segment_with_chosen_k(spark, tables).toPandas()
    assert list(members.cluster.isna()) == list(members.is_outlier)
    for kind, k in [("customer", 5), ("product", 4), ("country", 2)]:
        entities, points = load_entity_features(tables, kind)
        inliers = members[(members.entity == kind) & ~members.is_outlier].set_index(
            "member"
        )
        labels = inliers.cluster[entities.iloc[:, 0].astype(str)]
        assert (len(inliers), set(inliers.k), set(labels)) == (
            len(entities),
            {k},
            set(range(k)),
        )
        assert brute_force.sum_of_squares(
            points, labels
        ) <= 1.02 * brute_force.best_kmeans_inertia(points, k)


def test_segment_sales_report_matches_segment_assignments(spark, tables, job):
    lines = pd.read_parquet(f"{tables}/ledger_lines.parquet")
    segments = []
    for kind, key in [
        ("customer", "customer_id"),
        ("product", "description"),
        ("country", "country"),
    ]:
        segment_by_key = dict(
            collect_sorted_rows(
                job[f"{kind}_segments"].fillna("Outlier", "segment"), key, "segment"
            )
        )
        segments.append(lines[key].map(segment_by_key).fillna("Unknown"))
    months = lines.invoice_ts.map(lambda ts: ts.date().replace(day=1))
    distinct_cols = ["invoice", "customer_id"]
    assert collect_sorted_rows(queries.segment_sales_report(spark, tables)) == [
        (
            *key,
            len(group),
            group.quantity.sum(),
            pytest.approx(group.revenue.sum()),
            *group[distinct_cols].nunique(),
        )
        for key, group in lines.groupby([months, *segments])
    ]


def test_country_cluster_agreement(spark, tables, job):
    labels = to_sorted_pandas(queries.country_cluster_agreement(spark, tables))
    assert partition(labels.kmeans_cluster) == partition(
        to_sorted_pandas(job["country_segments"]).cluster
    )
    ward_members = collect_sorted_rows(
        queries.country_ward_members(spark, tables), "cluster", "countries"
    )
    assert (
        list(labels.groupby("ward_cluster").country.agg(", ".join).items())
        == ward_members
    )
    expected = brute_force.adjusted_rand(labels.kmeans_cluster, labels.ward_cluster)
    np.testing.assert_allclose(labels.adjusted_rand, expected)


def test_outliers_are_listed_and_have_no_segment(job):
    outliers_df = job["customer_segments"].where("is_outlier")
    assert set(collect_sorted_rows(outliers_df, "cluster", "segment", "pc1")) == {
        (None, None, None)
    }
    assert collect_sorted_rows(
        job["customer_outliers"], "customer_id"
    ) == collect_sorted_rows(outliers_df, "customer_id")


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (queries.segment_customers, "customer_segments"),
        (queries.segment_products, "product_segments"),
        (queries.segment_countries, "country_segments"),
    ],
)
def test_standalone_queries_match_combined_job(spark, tables, job, query, table):
    standalone_df = query(spark, tables)
    assert collect_sorted_rows(standalone_df) == collect_sorted_rows(
        job[table], *standalone_df.columns
    )


def test_keywords_are_most_frequent_words_per_segment(spark, tables, job):
    expected = []
    for segment, products in job["product_segments"].toPandas().groupby("segment"):
        word_counts = Counter(
            word
            for word in " ".join(products.description).upper().split()
            if word not in STOP_WORDS
        )
        top_words = sorted(
            word_counts.items(), key=lambda entry: (-entry[1], entry[0])
        )[:15]
        expected += [
            (segment, position, *entry)
            for position, entry in enumerate(top_words, start=1)
        ]
    assert (
        collect_sorted_rows(queries.product_segment_keywords(spark, tables))
        == collect_sorted_rows(job["product_keywords"])
        == expected
    )


def test_segment_count_is_capped_by_distinct_points(spark, tmp_path):
    rows = [
        line(customer_id=1),
        line(customer_id=2),
        line(9, customer_id=3, description=None, country=None),
    ]
    profiles_df = queries.run_segmentation(
        spark, write_tables(tmp_path, ledger_lines=rows)
    )
    assert collect_sorted_rows(profiles_df, "entity", "segment", "members") == [
        ("country", "Core Market", 1),
        ("customer", "Lapsed / At-Risk", 2),
        ("customer", "Loyal High-Value", 1),
        ("product", "High-Demand", 1),
    ]


def test_segments_are_empty_without_entities(spark, tmp_path):
    tables = segmentation.segment_countries(
        ledger(spark, [line(country=None)]), str(tmp_path)
    )
    assert tables["country_segments"].isEmpty()
    assert tables["country_profiles"].isEmpty()


def assert_valid_k_sweep(
    points: np.ndarray, sweep_df, largest_scored: int, silhouette_error: float
) -> None:
    sweep = sweep_df.toPandas().sort_values(["k", "cluster"])
    assert list(sweep.k.unique()) == list(range(1, 11))
    for k, clusters in sweep.groupby("k"):
        distances = brute_force.pairwise_distances(
            points, clusters.filter(like="centre_").to_numpy()
        )
        labels = distances.argmin(axis=1)
        assert list(clusters.members) == list(np.bincount(labels))
        np.testing.assert_allclose(clusters.wcss, (distances.min(axis=1) ** 2).sum())
        assert clusters.wcss.max() <= 1.05 * brute_force.best_kmeans_inertia(points, k)
        expected = (
            brute_force.silhouette_scores(points, labels).mean()
            if 2 <= k <= largest_scored
            else np.nan
        )
        np.testing.assert_allclose(clusters.silhouette, expected, atol=silhouette_error)
    assert set(sweep[sweep.is_best].k) == {sweep.k[sweep.silhouette.idxmax()]}


@pytest.fixture
def without_grid(monkeypatch):
    for name in ("CUSTOMERS", "PRODUCTS"):
        monkeypatch.setattr(
            queries, name, replace(getattr(queries, name), max_hidden_share=0.0)
        )


SWEEPS = [("customer", 9), ("product", 9), ("country", 10)]


@pytest.mark.parametrize(("kind", "largest_scored"), SWEEPS)
def test_k_sweep_is_exact_without_grid(
    spark, tables, without_grid, kind, largest_scored
):
    sweep_df = getattr(queries, f"{kind}_k_sweep")(spark, tables)
    assert_valid_k_sweep(
        load_entity_features(tables, kind)[1],
        sweep_df,
        largest_scored,
        silhouette_error=0,
    )


@pytest.mark.parametrize(("kind", "largest_scored"), SWEEPS)
def test_job_writes_valid_k_sweeps(job, tables, kind, largest_scored):
    assert_valid_k_sweep(
        load_entity_features(tables, kind)[1],
        job[f"{kind}_k_sweep"],
        largest_scored,
        silhouette_error=0.002,
    )


@pytest.mark.parametrize("kind", ["customer", "product"])
def test_k_sweep_on_large_dataset(spark, large_tables, kind):
    sweep_df = getattr(queries, f"{kind}_k_sweep")(spark, large_tables)
    assert_valid_k_sweep(
        load_entity_features(large_tables, kind)[1],
        sweep_df,
        largest_scored=9,
        silhouette_error=0.002,
    )


@pytest.mark.parametrize("folder", ["small_tables", "tables", "large_tables"])
def test_ward_approximates_exact_clusters_across_dataset_sizes(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    _, points = load_entity_features(data_dir, "customer")
    labels = to_sorted_pandas(queries.customer_ward_clusters(spark, data_dir))
    assert set(labels.leaf) == set(range(40))
    assert brute_force.sum_of_squares(
        points, labels.leaf
    ) <= 1.1 * brute_force.ward_sum_of_squares(points, 40)
    assert (
        partition(labels.cluster)
        == brute_force.ward(points, partition(labels.leaf), until=4)[1]
    )
    grids = queries.clustering_grids(spark, data_dir).toPandas().set_index("entity")
    assert (grids.members["customer"], grids.cell_width["country"]) == (len(points), 0)
    assert grids.lost_leaf_variance_share.between(
        grids.lost_variance_share, MAX_LOST_VARIANCE_SHARE
    ).all()


@pytest.mark.parametrize("kind", ["customer", "product", "country"])
def test_pca_projection_matches_svd(spark, tables, kind):
    _, points = load_entity_features(tables, kind)
    _, singular_values, axes = np.linalg.svd(points, full_matrices=False)
    projected = to_sorted_pandas(getattr(queries, f"{kind}_pca")(spark, tables))
    for rank, axis in enumerate(axes[:2], start=1):
        np.testing.assert_allclose(
            projected[f"pc{rank}"],
            points @ axis * np.sign(max(axis, key=abs)),
            atol=1e-9,
        )
        np.testing.assert_allclose(
            projected[f"explained_{rank}"],
            singular_values[rank - 1] ** 2 / (singular_values**2).sum(),
        )


def test_customer_ward_clusters_and_dendrogram_are_exact_without_grid(
    spark, tables, without_grid
):
    _, points = load_entity_features(tables, "customer")
    labels = to_sorted_pandas(queries.customer_ward_clusters(spark, tables))
    assert brute_force.sum_of_squares(points, labels.leaf) == pytest.approx(
        brute_force.ward_sum_of_squares(points, 40)
    )
    assert (
        partition(labels.cluster)
        == brute_force.ward(points, partition(labels.leaf), until=4)[1]
    )

    nodes = to_sorted_pandas(queries.customer_dendrogram(spark, tables))
    merges, _ = brute_force.ward(points, partition(labels.leaf))
    np.testing.assert_allclose(
        nodes.height, [0] * 40 + [height for _, _, height, _ in merges]
    )
    np.testing.assert_allclose(
        nodes.filter(like="centre_")[:40],
        brute_force.cluster_means(points, labels.leaf),
    )
    assert dict(nodes.groupby("parent").members.sum()) == dict(nodes.members[40:])
    assert set(nodes.cut_height) == {sorted(nodes.height)[-3]}


def test_country_ward_tree_and_members(spark, tables):
    entities, points = load_entity_features(tables, "country")
    singletons = partition(range(len(entities)))
    names = entities.country
    merges, _ = brute_force.ward(points, singletons)
    assert collect_sorted_rows(queries.country_ward_tree(spark, tables)) == [
        (step, names[a], names[b], pytest.approx(height), n)
        for step, (a, b, height, n) in enumerate(merges, start=1)
    ]
    clusters = sorted(
        brute_force.ward(points, singletons, until=3)[1],
        key=lambda rows: -entities.revenue[rows].mean(),
    )
    assert collect_sorted_rows(
        queries.country_ward_members(spark, tables),
        "cluster",
        "countries",
        "mean_basket_value",
    ) == [
        (
            cluster_id,
            ", ".join(names[rows]),
            pytest.approx(entities.avg_basket_value[rows].mean()),
        )
        for cluster_id, rows in enumerate(clusters, start=1)
    ]


def test_kmeans_ward_agreement(spark, tables):
    _, points = load_entity_features(tables, "customer")
    labels = to_sorted_pandas(queries.kmeans_ward_agreement(spark, tables))
    best_inertia = brute_force.best_kmeans_inertia(points, 4)
    assert (
        brute_force.sum_of_squares(points, labels.kmeans_cluster) <= 1.01 * best_inertia
    )
    assert brute_force.sum_of_squares(points, labels.ward_cluster) <= 1.6 * best_inertia
    expected = brute_force.adjusted_rand(labels.kmeans_cluster, labels.ward_cluster)
    np.testing.assert_allclose(labels.adjusted_rand, expected)


@pytest.mark.parametrize(
    ("fixtures", "tolerance"),
    [("tables without_grid", 1e-9), ("tables", 0.005), ("large_tables", 0.005)],
)
def test_tier_silhouette(spark, request, fixtures, tolerance):
    data_dir, *_ = map(request.getfixturevalue, fixtures.split())
    entities, points = load_entity_features(data_dir, "customer")
    tiers = entities.merge(
        pd.read_parquet(f"{data_dir}/account_tiers.parquet"), how="left"
    ).sales_tier.dropna()
    exact = pd.Series(
        brute_force.silhouette_scores(points[tiers.index], tiers), tiers.index
    )
    scores = to_sorted_pandas(queries.tier_silhouette(spark, data_dir))
    assert dict(zip(scores.sales_tier, scores.members)) == dict(tiers.value_counts())
    np.testing.assert_allclose(
        scores.silhouette, exact.groupby(tiers).mean(), atol=tolerance
    )
    np.testing.assert_allclose(scores.overall_silhouette, exact.mean(), atol=tolerance)


def test_open_year_scoring_uses_scaling_fitted_on_last_closed_year(spark, tables):
    last_year_sql = f"(SELECT * FROM ledger_lines WHERE invoice_ts::DATE > {shared_sql.LAST_DATE} - 365)"
    train_rfm = (
        run_sql(shared_sql.rfm(source=last_year_sql), tables)
        .to_pandas()[RFM]
        .to_numpy()
    )
    train_rfm = train_rfm[np.abs(brute_force.z_scores(train_rfm)).max(axis=1) < 3]

    def scale(values) -> np.ndarray:
        return (
            np.asarray(values, dtype=float) - train_rfm.mean(axis=0)
        ) / train_rfm.std(axis=0)

    scored = to_sorted_pandas(queries.score_open_year_customers(spark, tables))
    expected = (
        run_sql(f"{RAW_TO_CUSTOMER_RFM_SQL} ORDER BY 1", tables).to_pandas().dropna()
    )
    np.testing.assert_allclose(scored[expected.columns], expected)
    centres = scored.groupby("segment").first().filter(like="centre_")
    distances = brute_force.pairwise_distances(scale(scored[RFM]), scale(centres))
    assert list(scored.segment) == list(centres.index[distances.argmin(axis=1)])
    np.testing.assert_allclose(scored.distance, distances.min(axis=1))
    inertia = (
        brute_force.pairwise_distances(scale(train_rfm), scale(centres)).min(axis=1)
        ** 2
    ).sum()
    assert inertia <= 1.01 * brute_force.best_kmeans_inertia(scale(train_rfm), 4)
