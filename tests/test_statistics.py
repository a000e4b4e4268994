import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.builders import write_tables, ledger, line, collect_sorted_rows
from tests.comparison import run_sql
from tillwise.functions.numeric import stable_sum
from tillwise.operators import customers, outliers, overview, sampling
from tillwise.operators.frames import create_literal_table
from tillwise.operators.quantiles import exact_quantiles
from tillwise.operators.statistics import Distributions, correlation_matrix
from tillwise.queries import statistics as queries
from tillwise.sources.tables import ledger_lines


def make_column_df(spark, values):
    return create_literal_table(spark, zip(values), "x double")


def test_quantiles_are_exact_across_distributions(spark):
    rng = np.random.default_rng(0)
    samples = {
        "one": [5.0],
        "four": [1.0, 2.0, 3.0, 4.0],
        "signed": [-0.0, 0.0, *rng.normal(size=999)],
        "extreme": [-1e300, -1e-300, 0.0, 5e-324, 1e-300, 1e300],
        "within one band": 1000 + rng.random(500) / 1e6,
        "one hot value": [*[2.5] * 400, *rng.lognormal(size=800)],
    }
    rows = [
        (key, float(value), n)
        for key, values in samples.items()
        for value, n in Counter(values).items()
    ]
    counts_df = create_literal_table(
        spark, rows, "key string, value double, rows long"
    ).repartition(5)
    probabilities = {"least": 0.0, "q1": 0.25, "median": 0.5, "p99": 0.99, "most": 1.0}
    result = exact_quantiles(counts_df, ["key"], probabilities).collect()
    assert len(result) == len(samples)
    for key, n, *quantiles in result:
        assert n == len(samples[key])
        np.testing.assert_allclose(
            quantiles,
            np.quantile(samples[key], list(probabilities.values())),
            rtol=1e-13,
        )


def test_stable_sum_does_not_depend_on_partitioning(spark):
    values = np.random.default_rng(0).lognormal(size=20_000).round(2).tolist()
    df = make_column_df(spark, values)
    assert {df.repartition(n).agg(stable_sum("x")).first()[0] for n in (1, 3, 7)} == {
        math.fsum(values)
    }


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([1, 2, 3, 4, 10, None], (5, 3.536, 88.388, 1.697, 3.152)),
        ([0.1] * 7, (7, 0, 0, 0, 0)),
        ([1, 2, 3], (3, 1, 50, 0, None)),
        ([4], (1, None, None, None, None)),
        ([], (0, None, None, None, None)),
    ],
)
def test_dispersion_skewness_and_kurtosis(spark, values, expected):
    stats_df = Distributions(make_column_df(spark, values), ["x"]).descriptive_stats()
    assert collect_sorted_rows(
        stats_df, "n", "sd", "cv_pct", "skewness", "kurtosis"
    ) == [pytest.approx(expected, abs=1e-3)]


def test_constant_column_has_one_nonempty_bin_and_no_density_correlation_or_anomaly(
    spark,
):
    df = (
        make_column_df(spark, [0.1] * 9)
        .repartition(4)
        .withColumn("y", F.monotonically_increasing_id())
    )
    distributions = Distributions(df, ["x"])
    assert collect_sorted_rows(
        distributions.histograms().where("rows > 0"), "bin", "rows"
    ) == [(25, 9)]
    assert distributions.densities().isEmpty()
    assert [r for *_, r in collect_sorted_rows(correlation_matrix(df, ["x", "y"]))] == [
        None,
        None,
        None,
        1.0,
    ]
    assert collect_sorted_rows(outliers.anomaly_summary(df, "x")) == [(0.1, 0, 0)]


def test_pareto_curve_handles_multiple_partitions_and_ties(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    spend = [
        *[7.25] * 400,
        *np.random.default_rng(0).lognormal(2, 1, 800).round(2).tolist(),
    ]
    curve = customers.pareto_curve(
        create_literal_table(
            spark, enumerate(spend), "customer_id long, monetary double"
        )
    )
    curve = curve.toPandas().sort_values("position")

    expected = pd.Series(spend).sort_values(ascending=False, kind="stable")
    cumulative_pct = 100 * expected.cumsum().to_numpy() / expected.sum()
    assert list(curve.position) == list(range(1, 1201))
    assert list(curve.customer_id) == list(expected.index)
    np.testing.assert_allclose(curve.cumulative_pct, cumulative_pct, rtol=1e-10)
    assert list(np.flatnonzero(curve.is_pareto_point)) == [
        np.argmax(cumulative_pct >= 80)
    ]


def test_pareto_threshold_includes_exactly_eighty_percent(spark):
    spend_df = create_literal_table(
        spark, enumerate([1.3, 1.1, 0.3, 0.3]), "customer_id long, monetary double"
    )
    assert collect_sorted_rows(
        customers.pareto_point(customers.pareto_curve(spend_df))
    ) == [(50.0,)]


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    spark, large_tables
):
    exact = run_sql(
        """SELECT coalesce(month, 'all') AS period, count(*), count(DISTINCT invoice), count(DISTINCT customer_id),
            count(DISTINCT stock_code)
        FROM (SELECT *, strftime(invoice_ts, '%Y-%m') AS month FROM ledger_lines) GROUP BY ROLLUP (month) ORDER BY 1""",
        large_tables,
    ).to_pandas()
    columns = "period", "invoices", "customers", "stock_codes"
    estimates_df = queries.approx_distinct_counts(spark, large_tables)
    assert collect_sorted_rows(estimates_df, "period", "lines") == list(
        exact.iloc[:, :2].itertuples(index=False, name=None)
    )
    np.testing.assert_allclose(
        [row[1:] for row in collect_sorted_rows(estimates_df, *columns)],
        exact.iloc[:, 2:],
        rtol=0.03,
    )

    lines_df = ledger_lines(spark, large_tables)
    with_duplicates_df = overview.approx_distinct_counts(
        lines_df.union(lines_df.where("quantity > 3")).repartition(3)
    )
    assert collect_sorted_rows(with_duplicates_df, *columns) == collect_sorted_rows(
        estimates_df, *columns
    )


def test_approx_distinct_counts_include_empty_strings_but_not_nulls(spark):
    lines_df = ledger(
        spark, [line(invoice=invoice, stock_code=None) for invoice in ("", " ", None)]
    )
    assert set(
        collect_sorted_rows(
            overview.approx_distinct_counts(lines_df), "invoices", "stock_codes"
        )
    ) == {(2, 0)}


def test_sample_is_uniform_and_deterministic(spark, tables):
    lines_df = ledger_lines(spark, tables)
    sample_df = queries.sample_lines(spark, tables)
    sample_counts = Counter(collect_sorted_rows(sample_df))
    assert sample_counts.total() == 5000
    assert sample_counts <= Counter(collect_sorted_rows(lines_df))
    assert sample_counts == Counter(
        collect_sorted_rows(queries.sample_lines(spark, tables))
    )
    for measure in (
        F.col("quantity"),
        F.col("revenue"),
        F.unix_date(F.to_date("invoice_ts")),
    ):
        mean, stddev = lines_df.agg(F.avg(measure), F.stddev(measure)).first()
        assert abs(
            sample_df.agg(F.avg(measure)).first()[0] - mean
        ) < 4 * stddev / math.sqrt(5000)


def test_duplicate_rows_are_sampled_independently(spark, tmp_path):
    rows = [line(invoice="copy")] * 1000 + [
        line(invoice=str(n), country=None) for n in range(2000)
    ]
    lines_df = ledger_lines(spark, write_tables(tmp_path, ledger_lines=rows))
    sample_df = sampling.sample_rows(lines_df, 600, sampling.parquet_row_id())
    assert sample_df.count() == 600
    assert 160 < sample_df.where("invoice = 'copy'").count() < 240
    assert collect_sorted_rows(
        sampling.sample_rows(lines_df, 5000, sampling.parquet_row_id())
    ) == collect_sorted_rows(lines_df)
