"""Tests for models against simple baselines on held-out orders, and with sparse or degenerate training data."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.building import orders, collect_sorted_rows
from tests.comparing import physical_plan
from tillroll.models import (
    anomalies,
    discounts,
    forecasts,
    recommendations,
    returns,
    segments,
)
from tillroll.models.shortlists import PURCHASED_SENTINEL, Shortlist
from tillroll.operators.ordering import top_n_per_group
from tillroll.plans import models as plans
from tillroll.sources.tables import checkout_events, shop_orders
from tillroll.workspace import stored

OCTOBER = date(2025, 10, 1)


@pytest.fixture(scope="module")
def directory(samples):
    return str(samples / "sf0.1")


@pytest.fixture(scope="module")
def truth(directory):
    return pd.read_parquet(f"{directory}/shop_orders.parquet").drop_duplicates(
        "order_id"
    )


def to_pandas(df):
    return df.toArrow().to_pandas()


def area_under_roc(scores: pd.Series, is_positive: pd.Series) -> float:
    num_pos = is_positive.sum()
    num_neg = (~is_positive).sum()
    return (scores.rank()[is_positive].sum() - num_pos * (num_pos + 1) / 2) / (
        num_pos * num_neg
    )


def test_return_risk_beats_category_rate_baseline(spark, directory, truth):
    truth = truth.dropna(subset="order_date")
    is_holdout = truth["order_date"] >= date(2025, 1, 1)
    scored = to_pandas(plans.return_risk_model(spark, directory))
    assert sorted(scored["order_id"]) == sorted(truth.loc[is_holdout, "order_id"])
    assert scored["return_chance"].between(0, 1).all()

    labelled = truth.assign(back=truth["returned"] == "Yes", is_new=is_holdout)[
        truth["returned"].isin(["Yes", "No"])
    ]
    train = labelled[~labelled["is_new"]]
    holdout = labelled.merge(scored)
    baseline = (
        holdout["category"]
        .map(train.groupby("category")["back"].mean())
        .fillna(train["back"].mean())
    )
    assert (
        area_under_roc(holdout["return_chance"], holdout["back"])
        >= area_under_roc(baseline, holdout["back"]) + 0.02
    )
    assert holdout["return_chance"].mean() == pytest.approx(
        holdout["back"].mean(), rel=0.25
    )


@pytest.mark.parametrize("labels", [[], ["No", "No"], ["Yes"], ["Yes", "No"]])
def test_return_risk_is_valid_probability_with_degenerate_training_data(spark, labels):
    null_fields = dict.fromkeys(
        (
            "product_id",
            "category",
            "discount",
            "delivery_time_days",
            "region",
            "returned",
        )
    )
    model = returns.fit_return_model(
        orders(spark, [{"returned": label} for label in labels])
    )
    probabilities = [
        prob
        for _, prob in model.score(
            orders(spark, [null_fields, {"category": "new"}, {}])
        ).collect()
    ]
    assert len(probabilities) == 3 and all(0 < prob < 1 for prob in probabilities)


def test_category_forecast_beats_recent_mean_baseline(spark, directory, truth):
    result = to_pandas(plans.category_daily_forecast(spark, directory)).set_index(
        ["category", "forecast_date"]
    )
    train = truth[truth["order_date"] < OCTOBER]
    assert len(result) == len(set(result.index)) == 92 * train["category"].nunique()
    assert (result["forecast_orders"] >= 0).all()

    actual = (
        truth.groupby(["category", "order_date"])
        .size()
        .reindex(result.index, fill_value=0)
    )
    recent_mean = (
        train[train["order_date"] >= date(2025, 9, 3)].groupby("category").size() / 28
    )
    baseline = recent_mean.reindex(
        result.index.get_level_values("category"), fill_value=0
    ).to_numpy()
    assert ((result["forecast_orders"] - actual) ** 2).sum() <= 0.9 * (
        (baseline - actual) ** 2
    ).sum()


def test_product_forecast_beats_last_four_weeks_baseline(spark, directory, truth):
    result = (
        to_pandas(plans.product_demand_forecast(spark, directory))
        .set_index("product_id")
        .sort_index()
    )
    sales = truth[truth["quantity"] > 0]

    def sum_units(start_date, end_date):
        return (
            sales[sales["order_date"].between(start_date, end_date)]
            .groupby("product_id")["quantity"]
            .sum()
        )

    assert list(result.index) == list(sum_units(date.min, date(2025, 9, 30)).index)
    baseline = sum_units(date(2025, 9, 3), date(2025, 9, 30)).reindex(
        result.index, fill_value=0
    )
    actual = sum_units(OCTOBER, date(2025, 10, 28)).reindex(result.index, fill_value=0)
    assert (result["recent_units"] == baseline).all() and (
        result["forecast_units"] >= 0
    ).all()
    assert (result["forecast_units"] - actual).abs().sum() <= 0.95 * (
        baseline - actual
    ).abs().sum()
    assert result["forecast_units"].sum() == pytest.approx(actual.sum(), rel=0.25)


def test_forecasts_do_not_leak_future_data(spark, samples):
    history_df = shop_orders(spark, str(samples / "sf0.001"))
    for forecast in (
        lambda df: forecasts.forecast_category_orders(df, OCTOBER, date(2025, 10, 9)),
        lambda df: forecasts.forecast_product_demand(df, OCTOBER),
    ):
        expected = collect_sorted_rows(
            forecast(history_df.where(F.col("order_date") < OCTOBER))
        )
        assert collect_sorted_rows(forecast(history_df)) == [
            (*row[:-1], pytest.approx(row[-1])) for row in expected
        ]


def test_short_constant_history_gives_constant_forecast(spark):
    steady_orders = [
        {"order_date": date(2025, 9, day), "quantity": 2}
        for day in range(21, 31)
        for _ in range(3)
    ]
    sales_df = orders(
        spark,
        [
            *steady_orders,
            {"order_date": date(1970, 1, 1), "category": "Old", "quantity": 2},
        ],
    )
    forecast_df = forecasts.forecast_category_orders(
        sales_df, OCTOBER, date(2025, 10, 2)
    ).drop("forecast_date")
    assert (
        collect_sorted_rows(forecast_df)
        == [("Home", pytest.approx(3))] * 2 + [("Old", 0)] * 2
    )
    assert collect_sorted_rows(
        forecasts.forecast_product_demand(sales_df, OCTOBER)
    ) == [("P1", 60, pytest.approx(28 * 6))]


def test_forecast_is_robust_to_outlier_day(spark):
    steady_orders = [
        {"order_date": date(2025, 9, day)} for day in range(1, 31) for _ in range(3)
    ]
    sales_df = orders(spark, steady_orders + [{"order_date": date(2025, 9, 10)}] * 500)
    assert collect_sorted_rows(
        forecasts.forecast_category_orders(sales_df, OCTOBER, OCTOBER)
    ) == [("Home", OCTOBER, pytest.approx(3))]


def test_segments_have_lower_inertia_than_spend_quintiles(spark, directory, truth):
    result = to_pandas(plans.customer_segments(spark, directory)).sort_values(
        "customer_id"
    )
    paid_orders = truth.astype({"total_amount": float, "discount": float}).query(
        "total_amount > 0 and discount.notna()"
    )
    features = paid_orders.groupby("customer_id").agg(
        {"order_id": "size", "total_amount": "mean", "discount": "mean"}
    )
    assert list(result["customer_id"]) == list(features.index)
    assert np.allclose(
        result[["order_count", "mean_amount", "mean_discount"]], features
    )

    points = np.c_[
        np.log(features["order_id"]),
        np.log(features["total_amount"]),
        features["discount"],
    ]
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def squared_distances(labels):
        return np.array(
            [
                ((points - points[labels == label].mean(axis=0)) ** 2).sum(axis=1)
                for label in range(5)
            ]
        )

    labels = result["segment"].to_numpy()
    quintiles = (
        (features["total_amount"].rank(method="first").to_numpy(int) - 1)
        * 5
        // len(points)
    )
    assert set(labels) == set(range(5))
    assert (squared_distances(labels).argmin(axis=0) == labels).mean() >= 0.95
    assert (
        labels.choose(squared_distances(labels)).sum()
        <= 0.8 * quintiles.choose(squared_distances(quintiles)).sum()
    )


@pytest.mark.parametrize("amounts", [[5], [5, 5, 5], [5, 70, 5, 900]])
def test_only_identical_customers_share_a_segment_in_small_inputs(spark, amounts):
    sales_df = orders(
        spark,
        [
            {"customer_id": f"C{n}", "total_amount": Decimal(amount)}
            for n, amount in enumerate(amounts)
        ],
    )
    result_df = (
        segments.segment_customers(sales_df).select("segment", "mean_amount").distinct()
    )
    assert collect_sorted_rows(result_df) == list(enumerate(sorted(set(amounts))))


def test_recommendations_beat_popularity_baseline(spark, directory, truth):
    valid_orders = truth.dropna(subset=["customer_id", "product_id", "order_date"])
    is_holdout = valid_orders["order_date"] >= date(2025, 7, 1)
    purchases = pd.MultiIndex.from_frame(valid_orders[["customer_id", "product_id"]])
    train = set(purchases[~is_holdout])
    holdout = set(purchases[is_holdout])
    buyer_counts = Counter(product for _, product in train)
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    customers = {customer for customer, _ in train}
    baseline = {
        (customer, product)
        for customer in customers
        for product in islice(
            (
                product
                for product in popular_products
                if (customer, product) not in train
            ),
            5,
        )
    }

    result = plans.product_recommendations(spark, directory).collect()
    recommended = {(row.customer_id, row.product_id) for row in result}
    assert {row[:2] for row in result} == {
        (customer, rank) for customer in customers for rank in range(1, 6)
    }
    assert (
        len(recommended) == len(result) == 5 * len(customers)
        and not recommended & train
    )
    assert all(product in buyer_counts for _, product in recommended)
    assert len(recommended & holdout) > len(baseline & holdout)


def test_recommends_remaining_products_when_most_are_already_purchased(spark):
    catalogue = [f"P{i:02}" for i in range(30)]
    baskets = {
        "all": catalogue,
        "most": catalogue[1:17] + catalogue[18:29],
        "top": catalogue[:20],
    }
    sales_df = orders(
        spark,
        [
            {"customer_id": name, "product_id": product}
            for name in baskets
            for product in baskets[name]
        ],
    )
    recommended = defaultdict(set)
    for customer, _, product in recommendations.recommend(sales_df).collect():
        recommended[customer].add(product)
    assert recommended == {"most": {"P00", "P17", "P29"}, "top": set(catalogue[20:25])}


def test_tampered_checkouts_get_higher_anomaly_scores(spark, directory):
    model = anomalies.fit_anomaly_model(shop_orders(spark, directory))
    events_df = checkout_events(spark, directory).where(
        "quantity BETWEEN 1 AND 5 AND price > 0 AND total_amount > 0"
    )
    normal = to_pandas(model.score(events_df))
    # Synthetic anomalies, keyed by the feature that should be flagged.
    injected_anomalies = {
        "price": {
            "price": F.col("price") * 20,
            "total_amount": F.col("total_amount") * 20,
        },
        "quantity": {
            "quantity": F.col("quantity") * 12,
            "total_amount": F.col("total_amount") * 12,
        },
        "discount": {"total_amount": F.col("total_amount") * 0.4},
    }
    for feature, overrides in injected_anomalies.items():
        tampered = to_pandas(model.score(events_df.withColumns(overrides)))
        combined = pd.concat(
            [normal.assign(fault=False), tampered.assign(fault=True)], ignore_index=True
        )
        assert area_under_roc(combined["anomaly_score"], combined["fault"]) > 0.95
        assert tampered["oddest_trait"].mode()[0] == feature


def test_constant_quantity_has_null_explained_variance(spark):
    rates = [Decimal("0.00"), Decimal("0.10"), Decimal("0.20")] * 10
    flat = [{"product_id": "flat", "discount": rate, "quantity": 2} for rate in rates]
    rising = [
        {"product_id": "rising", "discount": rate, "quantity": int(1 + rate * 20)}
        for rate in rates
    ]
    assert collect_sorted_rows(
        discounts.fit_discount_response(orders(spark, flat + rising + [{}] * 30))
    ) == [
        ("flat", 30, 2, 0, None),
        pytest.approx(("rising", 30, 1, 20, 1)),
    ]


def test_return_risk_is_learned_per_category_at_high_cardinality(spark):
    history = [
        {
            "category": f"K{n}",
            "product_id": None,
            "returned": "Yes" if i < (8 if n % 2 else 1) else "No",
        }
        for n in range(150)
        for i in range(10)
    ]
    model = returns.fit_return_model(orders(spark, history))
    probabilities = [
        prob
        for _, prob in collect_sorted_rows(model.score(orders(spark, history[::10])))
    ]
    assert probabilities == pytest.approx([0.1, 0.8] * 75, abs=0.05)


def test_seasonality_includes_five_year_old_promotion_and_ignores_outlier_date(spark):
    days = (
        [OCTOBER - timedelta(days_ago) for days_ago in range(1, 2100)]
        + [date(2020, 10, 2)] * 40
        + [date(1970, 1, 1)]
    )
    daily_df = orders(spark, [{"order_date": day} for day in days]).withColumn(
        "orders", F.lit(1)
    )
    forecast = forecasts.fit_shop_forecast(daily_df, "orders", OCTOBER, 2)
    assert (
        forecast.years_back == [1, 2, 3, 4, 5]
        and forecast.season[1] > 3 * forecast.season[0]
    )


def test_buying_one_bundle_product_recommends_the_rest(spark):
    bundle = [f"B{i}" for i in range(9)]
    baskets = [bundle] * 10 + [[f"popular{i % 12}"] for i in range(240)] + [bundle[:1]]
    sales = [
        {"customer_id": f"C{n}", "product_id": product}
        for n, basket in enumerate(baskets)
        for product in basket
    ]
    result_df = recommendations.recommend(orders(spark, sales), n=8).where(
        "customer_id = 'C250'"
    )
    assert sorted(row.product_id for row in result_df.collect()) == bundle[1:]


def test_best_seller_candidate_fan_out_is_bounded(spark, monkeypatch):
    baskets = [["best", f"extra{i // 3}"] for i in range(3000)]
    baskets += [[f"popular{i}"] for i in range(12) for _ in range(2000 - 150 * i)]
    sales = [
        {"customer_id": f"C{n}", "product_id": product}
        for n, basket in enumerate(baskets)
        for product in basket
    ]
    row_counts = []

    def capture_row_count(df, *args):
        row_counts.append(df.count())
        return top_n_per_group(df, *args)

    monkeypatch.setattr(recommendations, "top_n_per_group", capture_row_count)
    assert recommendations.recommend(orders(spark, sales)).count() == 5 * len(baskets)
    assert 0 < sum(row_counts) < 25 * len(sales)


def test_recommendations_match_brute_force_scoring(spread_out):
    rng = np.random.default_rng(7)
    # A few popular products co-occur with most of a uniform catalogue, so weak affinities decide between close scores.
    purchased = np.zeros((6000, 70), bool)
    purchased[np.arange(6000), rng.integers(4, 70, 6000)] = True
    purchased[:1500] |= rng.random((1500, 70)) < [0.5] * 4 + [0.04] * 66
    purchased[:3] |= rng.random((3, 70)) < 0.8
    sales = [
        {"customer_id": f"C{customer:04}", "product_id": f"P{item:02}"}
        for customer, item in np.argwhere(purchased)
    ]

    buyer_counts = purchased.sum(axis=0)
    expected_overlap = np.outer(buyer_counts, buyer_counts) / len(purchased)
    affinities = (
        purchased.T.astype(int) @ purchased
        - expected_overlap
        - np.sqrt(expected_overlap)
        - 1
    ).clip(0) / (buyer_counts[:, None] + 5)
    scores = (
        buyer_counts / buyer_counts.sum()
        + 0.75 * (purchased @ affinities) / (purchased.sum(axis=1)[:, None] + 1)
    ).astype("float32")
    expected = [
        (f"C{customer:04}", position, f"P{item:02}")
        for customer in range(len(purchased))
        for position, item in enumerate(
            np.lexsort((-buyer_counts, -scores[customer], purchased[customer]))[:5],
            start=1,
        )
    ]
    assert (
        collect_sorted_rows(recommendations.recommend(orders(spread_out, sales)))
        == expected
    )


def test_candidates_are_not_exploded_and_results_are_independent_of_broadcast_limit(
    spark, samples, monkeypatch
):
    sales_df = shop_orders(spark, str(samples / "sf0.01"))
    plans_by_label = {}

    def capture_plan(df, label):
        plans_by_label[label] = physical_plan(df)
        return stored(df, label)

    monkeypatch.setattr(recommendations, "stored", capture_plan)
    expected = collect_sorted_rows(recommendations.recommend(sales_df))
    assert (
        "Generate" not in plans_by_label["contenders"]
        and "Window" not in plans_by_label["contenders"]
    )
    monkeypatch.setattr(recommendations, "_BROADCAST_PULLS", 30)
    assert collect_sorted_rows(recommendations.recommend(sales_df)) == expected


@pytest.mark.parametrize("batch_size", [1, 2, 4])
def test_shortlist_spans_batches_and_flags_only_near_ties(batch_size):
    purchases = pa.table(
        {
            "customer_id": ["A", "A", "A", "B"],
            "owns": [1, 1, 1, 1],
            "ranks": [[1, 5], [2, 5], [6, 1], [3]],
            "pulls": [
                [PURCHASED_SENTINEL, 1.0],
                [PURCHASED_SENTINEL, 1.0],
                [PURCHASED_SENTINEL, 1.0],
                [PURCHASED_SENTINEL],
            ],
            "unread": [0.01, 0.0, 0.0, 0.0],
        }
    )
    shortlist = Shortlist(
        2, 4, 1.0, last_ranks=np.array([1, 4, 6]), shares=np.array([0.3, 0.2, 0.05])
    )
    result = pa.Table.from_batches(
        shortlist.contenders(iter(purchases.to_batches(batch_size)))
    )
    assert [tuple(row.values()) for row in result.to_pylist()] == [
        ("A", 3, 1, 5, 0.05, 0.5, False),
        ("A", 3, 2, 3, 0.2, 0, True),
        ("A", 3, 3, 4, 0.2, 0, True),
        ("B", 1, 1, 1, 0.3, 0, False),
        ("B", 1, 2, 2, 0.2, 0, False),
    ]


def test_repeat_purchase_model_beats_recency_baseline(spark, directory, truth):
    valid_orders = truth.dropna(subset=["customer_id", "order_date"])
    customer_stats = (
        valid_orders[valid_orders["order_date"] < OCTOBER]
        .groupby("customer_id")["order_date"]
        .agg(["size", "max"])
    )
    result = (
        to_pandas(plans.repeat_purchase_model(spark, directory))
        .set_index("customer_id")
        .sort_index()
    )
    assert list(result[["order_count", "last_order_date"]].itertuples()) == list(
        customer_stats.itertuples()
    )

    holdout_buyers = valid_orders.loc[
        valid_orders["order_date"].between(OCTOBER, date(2025, 12, 31)), "customer_id"
    ]
    is_repeat_buyer = result.index.to_series().isin(holdout_buyers)
    baseline_auc = area_under_roc(
        result["last_order_date"].map(date.toordinal), is_repeat_buyer
    )
    assert (
        area_under_roc(result["repeat_chance"], is_repeat_buyer) >= baseline_auc + 0.02
    )
    assert result["repeat_chance"].mean() == pytest.approx(
        is_repeat_buyer.mean(), rel=0.25
    )
