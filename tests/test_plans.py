"""Tests for physical plan properties that don't affect results but matter for performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from tests.comparing import physical_plan
from tillroll.jobs.history import deduplicate_and_partition_by_date
from tillroll.models.returns import fit_return_model
from tillroll.operators.products import monthly_best_sellers
from tillroll.plans.catalogue import QUERIES
from tillroll.sources.synthetic import generate_sales


def get_executed_plan(df) -> str:
    df.collect()
    return physical_plan(df)


@pytest.fixture
def plan_of(spark, samples):
    return lambda name: get_executed_plan(
        QUERIES[name](spark, str(samples / "sf0.001"))
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("top_products", {"product_id", "quantity"}),
        ("monthly_activity", {"order_date", "total_amount"}),
        ("daily_product_spikes", {"order_id", "product_id", "order_date", "quantity"}),
        ("reject_counts", {"line"}),
    ],
)
def test_unused_columns_are_pruned(plan_of, name, columns):
    assert (
        set(
            re.findall(
                r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan_of(name))[1]
            )
        )
        == columns
    )


def test_filters_are_pushed_down(plan_of):
    assert re.search(
        r"PushedFilters: \[.*GreaterThan\(delivery_time_days,0\)",
        plan_of("orders_in_transit"),
    )


def test_line_is_split_once_for_multiple_predicates(spark, samples):
    plan = physical_plan(
        QUERIES["feed_history_reconciliation"](spark, str(samples / "sf0.001"))
    )
    assert plan.count("split(") == 1


def test_best_sellers_and_count_reuse_one_shuffle(plan_of):
    plan = plan_of("best_sellers_job")
    assert "ReusedExchange" in plan and "TakeOrderedAndProject" in plan


def test_top_five_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* 5, Partial", plan_of("sliding_top_products"))


@pytest.fixture
def lopsided_sales(spread_out):
    """Return sales skewed towards one product and one month, and lower the session's AQE size thresholds to 4 KB."""
    for setting in (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    ):
        spread_out.conf.set(f"spark.sql.adaptive.{setting}", "4k")
    spread_out.conf.set("spark.sql.shuffle.partitions", "32")
    hash_bucket = F.pmod(F.hash("order_id"), F.lit(3))
    hot_keys = {
        "product_id": (0, "P1"),
        "category": (1, "Home"),
        "order_date": (1, F.lit("2024-06-01").cast("date")),
    }
    return generate_sales(spread_out, 60_000, products=20_000).withColumns(
        {
            name: F.when(hash_bucket == bucket, value).otherwise(F.col(name))
            for name, (bucket, value) in hot_keys.items()
        }
    )


def test_return_scoring_uses_skew_join_for_hot_product(lopsided_sales):
    assert "skew=true" in get_executed_plan(
        fit_return_model(lopsided_sales).score(lopsided_sales)
    )


def test_monthly_best_sellers_uses_skew_join_for_hot_month(lopsided_sales):
    assert "skew=true" in get_executed_plan(monthly_best_sellers(lopsided_sales))


def test_single_shuffle_deduplicates_and_balances_skewed_date(lopsided_sales):
    result_df = deduplicate_and_partition_by_date(lopsided_sales.union(lopsided_sales))
    partition_sizes = [
        row["count"]
        for row in result_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert physical_plan(result_df).count("Exchange") == 1
    assert (
        sum(partition_sizes) == lopsided_sales.count()
        and max(partition_sizes) < sum(partition_sizes) / 10
    )
