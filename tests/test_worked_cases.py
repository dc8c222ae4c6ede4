"""Test reports against hand-calculated results, mostly at boundary values. All test data is synthetic."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.building import HEADER, at, line, order, collect_sorted_rows
from tests.odd_tables import write_tables
from tillroll.plans.catalogue import QUERIES

DAY = date(2024, 1, 31)


@pytest.fixture
def shop(spark, tmp_path):
    """Provide a factory that writes tables and returns a query runner. Orders are overrides of a valid default."""

    def setup_tables(*order_overrides, **tables):
        history = [
            order(order_id=f"O{i}") | overrides
            for i, overrides in enumerate(order_overrides)
        ]
        write_tables(tmp_path, {"shop_orders": history, **tables})
        return lambda name, *columns: collect_sorted_rows(
            QUERIES[name](spark, str(tmp_path)).select(*columns or "*")
        )

    return setup_tables


def make_amount_overrides(amount, **overrides):
    return {"total_amount": None if amount is None else Decimal(amount), **overrides}


def test_months_rank_by_row_count_then_date_with_nulls_last(shop):
    monthly_orders = [
        make_amount_overrides(1, order_date=date(2024, month, 1))
        for month in range(1, 13)
    ]
    query = shop(
        *monthly_orders,
        monthly_orders[-1],
        make_amount_overrides(None, order_date=None),
    )
    expected = [(f"2024-{month:02}", 1, 1, month + 1) for month in range(1, 12)] + [
        ("2024-12", 2, 2, 1)
    ]
    assert query("monthly_activity") == [(None, 1, None, 13), *expected]
    assert query("busiest_months") == expected


def test_category_shares_include_refunds_and_skip_null_revenue(shop):
    query = shop(
        make_amount_overrides(30, category="b"),
        make_amount_overrides(30, category=None),
        make_amount_overrides(-20, category="B"),
        make_amount_overrides(None, category="a"),
    )
    expected = [
        (None, 30, 75, 2),
        ("B", -20, -50, 3),
        ("a", None, None, 4),
        ("b", 30, 75, 1),
    ]
    assert query("category_revenue_share") == expected
    assert query("categories_by_revenue") == [row[:2] for row in expected]


def test_cube_distinguishes_nulls_from_subtotals(shop):
    cells = shop(make_amount_overrides(3, category=None), make_amount_overrides(4))(
        "sales_cube", "rolled_up", "category", "revenue"
    )
    assert len(cells) == 24
    assert [cell for cell in cells if cell[0] in (11, 15)] == [
        (11, None, 3),
        (11, "Home", 4),
        (15, None, 7),
    ]


def test_cohort_retention_uses_calendar_months(shop):
    query = shop(
        make_amount_overrides(1, order_date=DAY),
        make_amount_overrides(2, order_date=DAY + timedelta(1)),
        make_amount_overrides(None, customer_id="C2"),
    )
    assert query("cohort_retention") == [
        ("2024-01", 0, 2, 2, 1, 1),
        ("2024-01", 1, 1, 2, 0.5, 2),
    ]


def test_ages_outside_18_to_70_have_no_band(shop):
    ages = [{"customer_age": age} for age in (17, 18, 19, 70, 71)]
    query = shop(*ages, {"customer_age": 70, "category": None, "customer_id": None})
    actual = query(
        "buyer_demographics",
        "age_band",
        "category",
        "order_count",
        "buyers",
        "order_share",
    )
    assert actual == [
        (None, "Home", 2, 1, 1),
        (10, "Home", 2, 1, 1),
        (70, None, 1, 0, 0.5),
        (70, "Home", 1, 1, 0.5),
    ]


def test_abc_class_boundaries_are_inclusive_at_80_and_95_percent(shop):
    query = shop(
        *(
            make_amount_overrides(amount, product_id=f"P{n}")
            for n, amount in enumerate([60, 20, 10, 5, 5, 0])
        )
    )
    actual = query("product_abc_classes", "product_id", "cumulative_share", "abc_class")
    assert actual == [
        ("P0", 0.6, "A"),
        ("P1", 0.8, "A"),
        ("P2", 0.9, "B"),
        ("P3", 0.95, "B"),
        ("P4", 1, "C"),
    ]


def test_wilson_bound_matches_reference_value_for_five_returns_in_ten(shop):
    query = shop(
        *[{"returned": "Yes"}, {"returned": "yes"}] * 5,
        *[{"product_id": "P2", "returned": "Yes"}] * 9,
    )
    assert query("high_return_products") == [
        (1, "P1", 10, 5, pytest.approx(0.2366, abs=5e-5), 50)
    ]


def test_discount_cost_is_rounded_after_aggregation(shop):
    sale = make_amount_overrides(4, price=Decimal("0.10"), discount=Decimal("0.05"))
    query = shop(sale, sale, sale | {"profit_margin": Decimal(-5)})
    assert query("discount_profitability") == [
        ("Home", Decimal("0.05"), 3, 1, 12, -3, Decimal("0.02"), -25)
    ]


def test_trailing_totals_span_calendar_days(shop):
    query = shop(
        *(
            {"order_date": DAY + timedelta(day), "quantity": 10**n}
            for n, day in enumerate([0, 6, 7, 27, 28])
        )
    )
    actual = query("product_daily_trend", "units_7d", "units_28d", "units_to_date")
    assert actual == [
        (1, 1, 1),
        (11, 11, 11),
        (110, 111, 111),
        (1000, 1111, 1111),
        (11000, 11110, 11111),
    ]


def test_exactly_five_times_baseline_is_not_a_spike(shop):
    sales = [("P1", 0, 56), ("P1", 28, 10), ("P2", 0, 56), ("P2", 28, 11), ("P3", 0, 9)]
    query = shop(
        *(
            {"product_id": name, "order_date": DAY + timedelta(day), "quantity": n}
            for name, day, n in sales
        )
    )
    actual = query("daily_product_spikes", "product_id", "units", "baseline")
    assert actual == [("P1", 56, 0), ("P2", 11, 2), ("P2", 56, 0)]


def test_category_conflicts_ignore_padding_and_ascii_case_only(shop):
    spellings = [("P1", " Home"), ("P1", "HOME"), ("P2", "é"), ("P2", "É")]
    query = shop(
        *(
            {"product_id": product, "category": category}
            for product, category in spellings
        )
    )
    assert query("product_category_conflicts") == [("P2", 2, 2, "É", 1, 10)]


def test_file_is_flagged_as_resent_only_if_all_orders_were_seen_before(shop):
    files = {
        "a": [HEADER, line(), line(), " "],
        "b": [line() + ","],
        "c": [line(), line(order_id="O2")],
        "d": [HEADER],
    }
    lines = [
        {"file_name": name, "line_no": n, "line": text}
        for name in files
        for n, text in enumerate(files[name])
    ]
    assert shop(export_lines=lines)("export_file_audit") == [
        ("a", 4, True, 2, 0, 1, False),
        ("b", 1, False, 1, 1, 1, True),
        ("c", 2, False, 2, 0, 1, False),
        ("d", 1, True, 0, 0, 0, False),
    ]


def test_reconciliation_compares_latest_line_per_order_with_history(shop):
    lines = [
        line(order_id="O0", quantity=7),
        line(order_id="O0"),
        line(order_id="O1"),
        line(order_id="O9"),
    ]
    feed = [
        {"message_id": n, "received_at": at(0), "line": text}
        for n, text in enumerate(lines)
    ]
    query = shop({}, {"quantity": None}, feed_lines=feed)
    actual = query("feed_history_reconciliation", "order_id", "deliveries", "status")
    assert actual == [("O0", 2, "same"), ("O1", 1, "different"), ("O9", 1, "new")]


def test_delivery_time_percentiles_are_not_interpolated(shop):
    query = shop(*({"delivery_time_days": days} for days in (-1, *range(9), 64)))
    assert query("delivery_time_percentiles") == [
        ("North", "2024-01", 10, 10, 4, 8, 64)
    ]


def test_delay_bands_include_upper_bound(shop):
    events = [
        order(received_at=at(delay), event_time=at(0))
        for delay in (-0.001, 0, 5, 5.001)
    ]
    expected = [
        ("clock ahead", 1, 10, 0.25),
        ("within 30 s", 1, 10, 0.25),
        ("within 5 s", 2, 20, 0.5),
    ]
    assert shop(checkout_events=events)("checkout_delay_profile") == expected


def test_reverting_to_earlier_price_starts_new_period(shop):
    sales = [(0, 5), (0, 7), (9, 5), (10, 7), (10, 7), (10, 5), (11, 0), (20, 5)]
    query = shop(
        *(
            {"order_date": DAY + timedelta(day), "price": Decimal(price)}
            for day, price in sales
        )
    )
    second_start = DAY + timedelta(10)
    third_start = DAY + timedelta(20)
    expected = [
        ("P1", DAY, second_start, 5, 3),
        ("P1", second_start, third_start, 7, 3),
        ("P1", third_start, None, 5, 1),
    ]
    assert query("product_price_history") == expected
