import pytest

from tests.comparison import assert_same_table
from tillwise.queries.customers import pareto_curve, raw_to_customer_rfm
from tillwise.queries.segments import kmeans_ward_agreement
from tillwise.queries.statistics import sample_lines


def simulate_executor_loss(spark) -> None:
    """Remove all shuffle outputs and cached blocks to simulate executor loss."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(java_context.getPersistentRDDs().keySet()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "query", [raw_to_customer_rfm, pareto_curve, kmeans_ward_agreement, sample_lines]
)
def test_recomputed_result_is_unchanged_after_executor_loss(
    spark, tables, setting, query
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    result = query(spark, tables)
    before = result.toArrow()
    simulate_executor_loss(spark)
    assert_same_table(result.toArrow(), before)
