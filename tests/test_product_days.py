"""Tests for daily product reports: shuffles, skewed keys and edge cases. All test data is synthetic."""

import re
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.building import orders, collect_sorted_rows
from tests.comparing import physical_plan
from tillroll.operators.keys import split_skewed_keys
from tillroll.operators.products import price_history
from tillroll.operators.trends import daily_demand, daily_spikes

DAY = date(2024, 1, 31)


def day(offset: int) -> date:
    return DAY + timedelta(offset)


def shuffle_keys(df) -> list[list[str]]:
    """Return the partitioning columns of each shuffle, in reverse execution order."""
    shuffles = re.findall(r"Exchange (.*)", physical_plan(df))
    return [re.findall(r"(\w+)#\d+", shuffle) for shuffle in shuffles]


def generate_skewed_orders(count: int = 4000) -> list[dict]:
    """Generate five orders per day (800 days by default), with 20% of them for a single product."""
    return [
        {"product_id": f"P{n}" if n % 5 else "best", "order_date": day(n // 5)}
        for n in range(count)
    ]


@pytest.mark.parametrize(
    ("hot", "order_count"), [({}, 6000), ({"order_id": "again"}, 4001)]
)
def test_hot_keys_and_duplicate_orders_do_not_skew_partitions(
    spread_out, hot, order_count
):
    sales_df = orders(spread_out, generate_skewed_orders() + [hot] * 2000)
    regular_df, skewed_df = split_skewed_keys(sales_df, "product_id", "order_date")
    for df in (regular_df, skewed_df):
        assert (
            df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
            < 750
        )
    assert regular_df.union(skewed_df).distinct().count() == order_count


def test_price_history_shuffles_by_product_day_then_by_product(spread_out):
    history_df = price_history(orders(spread_out, generate_skewed_orders()))
    assert shuffle_keys(history_df) == [["product_id"], ["product_id", "order_date"]]


def test_price_history_repartitions_hot_key_by_order_and_keeps_most_frequent_price(
    spread_out,
):
    prices = [7] * 501 + [5] * 500
    flash_orders = [
        {
            "order_id": f"flash-{n}",
            "product_id": "best",
            "order_date": day(9),
            "price": Decimal(price),
        }
        for n, price in enumerate(prices)
    ]
    history_df = price_history(
        orders(spread_out, generate_skewed_orders() + flash_orders + flash_orders[-50:])
    )
    assert ["product_id", "order_date", "order_id"] in shuffle_keys(history_df)
    assert history_df.agg(F.sum("order_count")).first()[0] == 5001
    assert collect_sorted_rows(history_df.filter("product_id = 'best'")) == [
        ("best", day(0), day(9), 10, 9),
        ("best", day(9), day(10), 7, 1002),
        ("best", day(10), None, 10, 790),
    ]


# With one partition no key counts as skewed; with many partitions every key does.
@pytest.mark.parametrize("partitions", [1, 64])
def test_price_history_skips_duplicates_and_incomplete_rows(spread_out, partitions):
    spread_out.conf.set("spark.sql.shuffle.partitions", partitions)
    sales = [
        *[("O1", "P1", day(0), 9)] * 3,
        ("O2", "P1", day(0), 8),
        *[(None, "P1", day(0), 9)] * 2,
        *[(None, "P1", day(1), 4)] * 2,
        ("O1", "P1", day(2), 9),
        ("O1", "P1", day(2), 6),
        ("O3", "", date.min, 1),
        ("O4", "", date.max, 1),
        ("O5", None, day(0), 1),
        ("O6", "P1", None, 1),
        ("O7", "P1", day(3), None),
        ("O8", "P1", day(3), 0),
    ]
    overrides = [
        dict(zip(("order_id", "product_id", "order_date", "price"), sale))
        for sale in sales
    ]
    assert collect_sorted_rows(price_history(orders(spread_out, overrides))) == [
        ("", date.min, None, 1, 2),
        ("P1", day(0), day(1), 8, 2),
        ("P1", day(1), day(2), 4, 0),
        ("P1", day(2), None, 6, 2),
    ]
    assert collect_sorted_rows(price_history(orders(spread_out, []))) == []


def test_daily_spikes_uses_two_shuffles_with_one_sort_each(spread_out):
    spikes_df = daily_spikes(orders(spread_out, generate_skewed_orders()))
    assert shuffle_keys(spikes_df) == [["product_id"], ["product_id", "order_date"]]
    plan = physical_plan(spikes_df)
    assert plan.count("Sort [") == 2 and "HashAggregate" not in plan


def test_daily_spikes_repartitions_hot_key_by_order_and_keeps_full_total_in_baseline(
    spread_out,
):
    flash_orders = [
        {"order_id": f"flash-{n}", "order_date": day(0), "quantity": 1 + n % 2}
        for n in range(1400)
    ]
    later_orders = [
        {"order_date": day(28), "quantity": 376},
        {"order_date": day(29), "quantity": 67},
    ]
    sales = [
        sale | {"product_id": "new"}
        for sale in flash_orders + later_orders + flash_orders
    ]
    spikes_df = daily_spikes(orders(spread_out, generate_skewed_orders() + sales))
    assert ["product_id", "order_date", "order_id"] in shuffle_keys(spikes_df)
    assert collect_sorted_rows(spikes_df) == [
        ("new", day(0), 2100, 1400, 0),
        ("new", day(28), 376, 1, 75),
    ]


@pytest.mark.parametrize(
    ("shuffle_once", "partitions"), [(False, 8), (True, 1), (True, 64)]
)
def test_daily_demand_skips_duplicates_and_incomplete_rows(
    spread_out, shuffle_once, partitions
):
    spread_out.conf.set("spark.sql.shuffle.partitions", partitions)
    max_int = 2**31 - 1
    sales = [
        *[("O1", "P1", day(0), 9)] * 3,
        *[(None, "P1", day(0), 9)] * 2,
        ("O1", "P1", day(1), 9),
        ("O1", "P1", day(1), 6),
        ("O2", "", date.min, max_int),
        ("O3", "", date.min, max_int),
        ("O4", "", date.max, 1),
        ("O5", None, day(0), 1),
        ("O6", "P1", None, 1),
        ("O7", "P1", day(0), None),
        ("O8", "P1", day(0), 0),
        ("O9", "P1", day(0), -1),
    ]
    overrides = [
        dict(zip(("order_id", "product_id", "order_date", "quantity"), sale))
        for sale in sales
    ]
    assert collect_sorted_rows(
        daily_demand(orders(spread_out, overrides), shuffle_once)
    ) == [
        ("", date.min, 2 * max_int, 2),
        ("", date.max, 1, 1),
        ("P1", day(0), 18, 2),
        ("P1", day(1), 15, 2),
    ]
    assert collect_sorted_rows(daily_spikes(orders(spread_out, []))) == []
