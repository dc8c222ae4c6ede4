"""Tests comparing sketch estimates with exact results."""

import bisect
import random
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.building import at, make_df, orders, collect_sorted_rows
from tillroll.jobs.publishing import add_buyer_sketches, buyer_sketches
from tillroll.operators import sketches
from tillroll.schema import CHECKOUT_EVENTS
from tillroll.sources.tables import checkout_events, shop_orders
from tillroll.streaming import estimates
from tillroll.streaming.replay import replay


@pytest.fixture(scope="module")
def history(spark, samples):
    edge_cases = [
        {
            "order_id": "",
            "category": "empty ids",
            "customer_id": "",
            "product_id": "",
            "region": "empty ids",
        },
        {
            "category": "no ids",
            "customer_id": None,
            "product_id": None,
            "total_amount": Decimal("9999999999999999.99"),
        },
    ]
    return shop_orders(spark, str(samples / "sf0.1")).unionByName(
        orders(spark, edge_cases)
    )


def assert_close_count(estimate: int, values: set):
    assert abs(estimate - len(values)) <= max(2, 0.05 * len(values))
    assert (estimate == 0) == (not values)


def test_distinct_summary(history):
    groups = defaultdict(list)
    columns = (
        "category",
        F.date_format("order_date", "yyyy-MM"),
        "order_id",
        "customer_id",
        "product_id",
    )
    for category, month, *ids in history.select(*columns).collect():
        for key in (
            ("category_month", category, month),
            ("category", category, None),
            ("month", None, month),
        ):
            groups[key].append(ids)
        groups["all", None, None].append(ids)
    result = sketches.distinct_summary(history).collect()
    assert Counter(row[:3] for row in result) == dict.fromkeys(groups, 1)
    for row in result:
        assert row.row_count == len(groups[row[:3]])
        for estimate, values in zip(row[4:], zip(*groups[row[:3]]), strict=True):
            assert_close_count(estimate, set(values) - {None})


def test_distinct_summary_returns_one_row_of_zeros_for_empty_input(spark):
    assert collect_sorted_rows(sketches.distinct_summary(orders(spark, []))) == [
        ("all", None, None, 0, 0, 0, 0)
    ]


def test_rolling_buyers_from_overlapping_loads(spark, history, tmp_path):
    add_buyer_sketches(history.filter("order_id < 'O25'"), str(tmp_path))
    add_buyer_sketches(history.filter("order_id > 'O15'"), str(tmp_path))
    buyers = defaultdict(set)
    for region, day, customer in history.select(
        "region", "order_date", "customer_id"
    ).collect():
        if day and customer is not None:
            buyers[region, day].add(customer)
    result = sketches.rolling_buyers(buyer_sketches(spark, str(tmp_path))).collect()
    assert Counter(row[:2] for row in result) == dict.fromkeys(buyers, 1)
    for region, day, *counts in result:
        daily_buyers = [
            buyers.get((region, day - timedelta(days_ago)), ())
            for days_ago in range(30)
        ]
        for estimate, window_days in zip(counts, (1, 7, 30), strict=True):
            assert_close_count(estimate, set().union(*daily_buyers[:window_days]))


def test_order_value_quantiles(history):
    amounts = defaultdict(list)
    for category, amount in collect_sorted_rows(
        history.filter("total_amount IS NOT NULL").select("category", "total_amount")
    ):
        amounts[category].append(amount)
    result = sketches.order_value_quantiles(history).collect()
    assert Counter(row[:2] for row in result) == {
        (name, percent): 1 for name in amounts for percent in (25, 50, 90, 99)
    }
    for category, percent, count, amount in result:
        low_rank, high_rank = (
            search(amounts[category], amount)
            for search in (bisect.bisect_left, bisect.bisect_right)
        )
        assert count == len(amounts[category]) and high_rank > low_rank
        assert (
            low_rank <= (percent / 100 + 0.001) * count + 1
            and high_rank >= (percent / 100 - 0.001) * count - 1
        )


def test_active_buyers(spark, samples):
    burst_events = [
        {"event_id": -n, "received_at": at(82_000), "customer_id": "x" * n}
        for n in range(3000)
    ]
    events_df = checkout_events(spark, str(samples / "sf0.01")).unionByName(
        make_df(spark, burst_events, CHECKOUT_EVENTS)
    )
    windows = defaultdict(list)
    for second, region, customer in collect_sorted_rows(
        events_df.select("received_at", "region", "customer_id")
    ):
        for offset in (10, 20, 30) if customer is not None else ():
            windows[second // 10 * 10 + offset, region].append(customer)
    result = collect_sorted_rows(
        estimates.ACTIVE_BUYERS.read(
            spark, replay(events_df, estimates.start_active_buyers)
        )
    )
    assert Counter(row[:2] for row in result) == dict.fromkeys(windows, 1)
    for window_end, region, event_count, buyer_count in result:
        assert event_count == len(windows[window_end, region])
        assert_close_count(buyer_count, set(windows[window_end, region]))


def test_finds_heavy_hitters_with_more_products_than_counters(spark, monkeypatch):
    monkeypatch.setattr("tillroll.streaming.replay._ROWS_PER_PARTITION", 600)
    rng = random.Random(4)
    sales = [
        (rng.random() * 300, f"rare {i}", rng.randint(1, 9)) for i in range(20_000)
    ]
    sales += [(0, "early", 1050), (300, "late", 1050), (150, "not quite", 820)]
    sales += [(second, "steady", 4) for second in range(263)]
    events = [
        {"received_at": at(second), "product_id": name, "quantity": units}
        for second, name, units in sales
    ]
    events += [
        {"received_at": at(1), "product_id": name, "quantity": q}
        for name, q in ((None, 9000), ("early", -900))
    ]
    output_dir = replay(
        make_df(spark, events, CHECKOUT_EVENTS), estimates.start_unit_counters
    )

    summary_df = estimates.UNIT_COUNTERS.read(spark, output_dir)
    total_units = sum(units for *_, units in sales)
    assert summary_df.count() <= estimates.MAX_COUNTERS + 1
    assert 820 < 0.008 * total_units and 0.01 * total_units <= 1050
    assert collect_sorted_rows(estimates.heavy_products(spark, output_dir)) == [
        (name, pytest.approx(units, abs=0.001 * total_units), total_units)
        for name, units in (("early", 1050), ("late", 1050), ("steady", 1052))
    ]
