"""Edge-case tests for batch reports, using inputs small enough to verify by hand."""

import random
import statistics
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.building import at, orders, collect_sorted_rows, table
from tillroll.operators import (
    customers,
    delivery,
    products,
    quality,
    timeliness,
    totals,
    trends,
    windows,
)


def day(offset: int) -> date:
    return date(2024, 1, 1) + timedelta(offset)


def test_return_rates_round_half_to_even(spark):
    def make_rows(category, return_count, row_count):
        return [
            {"category": category, "returned": "Yes" if i < return_count else "yes"}
            for i in range(row_count)
        ]

    df = orders(
        spark,
        make_rows("a", 1, 16)
        + make_rows("b", 3, 16)
        + make_rows(None, 3, 16)
        + make_rows("c", 1, 1),
    )
    result_df = totals.categories_by_return_rate(df).select(
        "position", "category", "return_rate_pct"
    )
    assert collect_sorted_rows(result_df) == [
        (1, "c", Decimal("100.0")),
        (2, "b", Decimal("18.8")),
        (3, None, Decimal("18.8")),
        (4, "a", Decimal("6.2")),
    ]


def test_amount_audit_has_half_cent_tolerance(spark):
    sale = {"price": Decimal("0.10"), "discount": Decimal("0.05")}
    df = orders(
        spark,
        [sale | {"total_amount": Decimal(total)} for total in ("0.09", "0.10", "0.11")],
    )
    assert collect_sorted_rows(quality.audit_amounts(df)) == [
        ("O000002", Decimal("0.11"), Decimal("0.10"), Decimal("0.01"))
    ]


def test_category_growth_is_null_when_comparison_month_is_missing(spark):
    amounts = {
        date(2023, 3, 9): 10,
        date(2024, 1, 9): 20,
        date(2024, 3, 9): 30,
        date(2024, 4, 9): 15,
    }
    df = orders(
        spark,
        [
            {"order_date": dt, "total_amount": Decimal(amount)}
            for dt, amount in amounts.items()
        ],
    )
    assert collect_sorted_rows(
        trends.category_growth(df).drop("category", "revenue")
    ) == [
        ("2023-03", 10, None, None),
        ("2024-01", 20, None, None),
        ("2024-03", 50, None, 200.0),
        ("2024-04", 65, -50.0, None),
    ]


def test_day_without_orders_ends_peak_period(spark):
    counts = {0: 4, 1: 5, 2: 5, 4: 9, 5: 3} | dict.fromkeys(range(10, 16), 2)
    df = orders(
        spark,
        [
            {"order_date": day(offset)}
            for offset, count in counts.items()
            for _ in range(count)
        ],
    )
    assert collect_sorted_rows(trends.peak_periods(df).drop("revenue")) == [
        (day(0), day(2), 3, 14, day(1)),
        (day(4), day(4), 1, 9, day(4)),
    ]


def test_baselines_match_iterative_sigma_clipping(spark):
    rng = random.Random(3)
    series = {
        f"P{i}": [int(rng.paretovariate(0.9)) for _ in range(80)] for i in range(25)
    }
    # With nine equal values, the tenth is exactly three standard deviations from the mean.
    series |= {
        "on the limit": [1] * 9 + [11],
        "over the limit": [1] * 10 + [12],
        "single": [7],
    }
    df = orders(
        spark,
        [
            {"product_id": product_id, "order_date": day(offset), "quantity": units}
            for product_id, values in series.items()
            for offset, units in enumerate(values)
        ],
    )

    def sigma_clip(values):
        threshold = statistics.mean(values) + 3 * statistics.pstdev(values)
        inliers = [value for value in values if value <= threshold]
        return (
            (len(values), statistics.mean(values), threshold)
            if inliers == values
            else sigma_clip(inliers)
        )

    actual = {
        product_id: stats
        for product_id, *stats in trends.sigma_clipped_baselines(df).collect()
    }
    assert (actual["on the limit"][1], actual["over the limit"][1]) == (0, 1)
    for product_id, values in series.items():
        inlier_count, mean, threshold = sigma_clip(values)
        assert actual[product_id] == pytest.approx(
            [len(values), len(values) - inlier_count, mean, threshold]
        )


def test_monthly_best_sellers_report_previous_rank_outside_top_n(spark):
    january = [{"product_id": f"P{i}", "quantity": 5} for i in range(9)]
    february = [
        {"product_id": product_id, "order_date": day(40)}
        for product_id in ("P7", "new")
    ]
    result_df = products.monthly_best_sellers(orders(spark, january + february)).filter(
        "month = '2024-02'"
    )
    assert collect_sorted_rows(result_df.select("product_id", "previous_position")) == [
        ("P7", 8),
        ("new", None),
    ]


def test_tied_customers_get_equal_rfm_scores(spark):
    amounts = [1, 2, 2, 2, 2, 2, 2, 3, 4, 5]
    df = orders(
        spark,
        [
            {"customer_id": f"C{n}", "total_amount": Decimal(amount)}
            for n, amount in enumerate(amounts)
        ],
    )
    result_df = (
        customers.rfm_scores(df)
        .select("revenue", "revenue_score", "frequency_score")
        .distinct()
    )
    assert collect_sorted_rows(result_df) == [
        (1, 1, 1),
        (2, 1, 1),
        (3, 4, 1),
        (4, 5, 1),
        (5, 5, 1),
    ]


def test_orders_are_in_transit_until_the_day_before_delivery(spark):
    shipments = [(0, 3), (1, 1), (5, 1), (7, 0)]
    df = orders(
        spark,
        [
            {"order_date": day(start), "delivery_time_days": days}
            for start, days in shipments
        ],
    )
    result_df = delivery.orders_in_transit(df).select("transit_date", "order_count")
    assert collect_sorted_rows(result_df) == [
        (day(0), 1),
        (day(1), 2),
        (day(2), 1),
        (day(5), 1),
    ]


def test_sliding_windows_are_end_exclusive_and_drop_net_zero_sales(spark):
    sales = [
        (1, "P1", 4),
        (5, "P2", 4),
        (10, "P2", 2),
        (25, "P3", 60),
        (31, "P1", 2),
        (33, "P1", -2),
        (95, "P4", 1),
    ]
    df = table(
        spark,
        "time timestamp, product_id string, quantity int",
        [(at(s), p, q) for s, p, q in sales],
    )
    totals_df = windows.by_window_end(windows.windowed_totals(df, "time"))
    leaderboards = {}
    for end, _, product_id, units in collect_sorted_rows(
        windows.windowed_top_products(totals_df)
    ):
        leaderboards.setdefault(end, []).append((product_id, units))
    assert leaderboards == {
        10: [("P1", 4), ("P2", 4)],
        20: [("P2", 6), ("P1", 4)],
        30: [("P3", 60), ("P2", 6), ("P1", 4)],
        40: [("P3", 60), ("P2", 2)],
        50: [("P3", 60)],
    } | dict.fromkeys((100, 110, 120), [("P4", 1)])
    assert collect_sorted_rows(windows.spike_alerts(totals_df)) == [
        (end, "P3", 60) for end in (30, 40, 50)
    ]
    assert windows.spike_alerts(totals_df, threshold=60).isEmpty()


def test_find_outages_detects_gaps_of_at_least_one_window(spread_out):
    df = table(
        spread_out,
        "received_at timestamp",
        [(at(second),) for second in (1, 29, 58.5, 88.5, 89, 500)],
    )
    assert collect_sorted_rows(timeliness.find_outages(df)) == [
        (58.5, 88.5, 30),
        (89, 500, 411),
    ]


def test_leaderboard_corrections_include_late_sales_but_not_late_duplicates(spark):
    deliveries = [
        ("O1", "P1", 1),
        ("O1", "P1", 500),
        ("O2", "P2", 121),
        ("O3", "P3", -1),
    ]
    df = table(
        spark,
        "order_id string, product_id string, received_at timestamp, event_time timestamp, quantity int",
        [
            (order_id, product_id, at(delay), at(0), 2)
            for order_id, product_id, delay in deliveries
        ],
    )
    assert collect_sorted_rows(timeliness.leaderboard_corrections(df)) == [
        (end, "P2", "entered", 2) for end in (10, 20, 30)
    ]
