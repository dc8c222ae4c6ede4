"""Tests that jobs return the same results when executor shuffle and cache data is lost between steps."""

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tests.comparing import assert_same_table
from tillroll.plans.catalogue import QUERIES


def lose_executor_data(spark) -> None:
    """Simulate executor loss by discarding all shuffle output and cached partitions."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs().keySet()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "name",
    [
        "product_abc_classes",
        "next_purchase_rank",
        "live_top_products",
        "stream_revised_product_totals",
    ],
)
def test_query_recovers_from_executor_loss_after_every_step(
    spread_out, samples, monkeypatch, name
):
    def run_query():
        return QUERIES[name](spread_out, str(samples / "sf0.001")).toArrow()

    def with_executor_loss(action):
        def wrapper(df):
            result = action(df)
            injected_failures.append(lose_executor_data(spread_out))
            return result

        return wrapper

    expected, injected_failures = run_query(), []
    for action_name in ("checkpoint", "count"):
        monkeypatch.setattr(
            DataFrame, action_name, with_executor_loss(getattr(DataFrame, action_name))
        )
    assert_same_table(run_query(), expected)
    assert injected_failures
