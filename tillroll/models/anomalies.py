"""Order anomaly detection using the histogram-based outlier score (HBOS; Goldstein and Dengel, 2012).

Each order has five features: price relative to the product's baseline, quantity, the discount implied by
its total, amount, and amount relative to the customer's baseline. A histogram of each feature is built
from the order history. The score sums the surprisal of the order's bins relative to the most frequent
bins, so it can always be attributed to individual features.
"""

import math
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.keys import filter_not_null, distinct_orders
from tillroll.operators.ordering import descending_by, with_positions
from tillroll.workspace import stored

_INPUT_COLUMNS = ("product_id", "customer_id", "price", "quantity", "total_amount")
_BIN_WIDTHS = {
    "price": 0.2,
    "quantity": 0.25,
    "discount": 0.05,
    "amount": 1.0,
    "buyer": 1.0,
}
# Bin indices are clipped to [-60, 60], so the model size is fixed.
_MAX_BIN = 60
# Reserved bins for null inputs and for undefined feature values, such as the log of a zero price.
_MISSING_BIN = _MAX_BIN + 1
_IMPOSSIBLE_BIN = _MAX_BIN + 2


@dataclass(frozen=True)
class AnomalyModel:
    """Fitted HBOS model: product and customer baselines, and per-bin surprisal scores for each feature."""

    product_norms: DataFrame
    buyer_norms: DataFrame
    surprises: Mapping[str, list[float]]

    def score(self, orders: DataFrame) -> DataFrame:
        """Add ``anomaly_score`` and ``oddest_trait`` to a batch or streaming DataFrame of orders or checkouts."""
        bins = _feature_bins(leave_own_out=False)
        scores = F.col("parts")
        surprisals = F.array(
            *(F.lit(self.surprises[name])[bins[name] + _MAX_BIN] for name in bins)
        )
        total = sum(scores[index] for index in range(len(bins)))
        top_feature = F.element_at(
            F.lit(list(bins)), F.array_position(scores, F.array_max(scores)).cast("int")
        )
        return (
            _join_baselines(orders, self.product_norms, self.buyer_norms)
            .withColumn("parts", surprisals)
            .select(
                *orders.columns,
                total.alias("anomaly_score"),
                F.when(total > 0, top_feature).alias("oddest_trait"),
            )
        )


def fit_anomaly_model(orders: DataFrame) -> AnomalyModel:
    """Fit baselines and feature histograms on unlabelled order history, which may itself contain anomalies."""
    history = stored(
        distinct_orders(orders, *_INPUT_COLUMNS).drop("order_id"), "ordinary-orders"
    )
    product_baselines = stored(
        _compute_baselines(history, "product_id", "price"), "product-norms"
    )
    customer_baselines = stored(
        _compute_baselines(history, "customer_id", "total_amount"), "buyer-norms"
    )

    binned = _join_baselines(history, product_baselines, customer_baselines).select(
        *(
            value.alias(name)
            for name, value in _feature_bins(leave_own_out=True).items()
        )
    )
    counts: dict[str, dict[int, int]] = defaultdict(dict)
    for feature, bin_id, count in (
        binned.unpivot([], None, "trait", "bin")
        .groupBy("trait", "bin")
        .count()
        .collect()
    ):
        counts[feature][bin_id] = count
    return AnomalyModel(
        product_baselines,
        customer_baselines,
        {name: _surprisal_scores(counts[name]) for name in _BIN_WIDTHS},
    )


def rank_anomalies(history: DataFrame, events: DataFrame) -> DataFrame:
    """Return each checkout's anomaly score, top contributing feature and rank by descending score."""
    scored = fit_anomaly_model(history).score(
        events.select("event_id", "order_id", *_INPUT_COLUMNS)
    )
    scored = stored(scored.drop(*_INPUT_COLUMNS), "anomaly-scores")
    return with_positions(scored, descending_by("anomaly_score", "event_id"), "bigint")


def _compute_baselines(history: DataFrame, key_col: str, value_col: str) -> DataFrame:
    log_value = F.ln(value_col)
    return (
        filter_not_null(history, key_col)
        .groupBy(key_col)
        .agg(
            F.sum(log_value).alias(f"{value_col}_logs"),
            F.count(log_value).alias(f"{value_col}_orders"),
        )
    )


def _join_baselines(
    orders: DataFrame, product_baselines: DataFrame, customer_baselines: DataFrame
) -> DataFrame:
    return orders.join(product_baselines, "product_id", "left").join(
        customer_baselines, "customer_id", "left"
    )


def _feature_bins(leave_own_out: bool) -> dict[str, Column]:
    """Return a bin expression for each feature.

    Set ``leave_own_out`` for training orders, so that each is compared with a leave-one-out baseline.
    """

    def log_ratio_to_baseline(name: str) -> Column:
        log_value = F.ln(name)
        log_sum = F.col(f"{name}_logs")
        count = F.col(f"{name}_orders")
        baseline = (
            F.try_divide(log_sum - log_value, count - 1)
            if leave_own_out
            else F.try_divide(log_sum, count)
        )
        return log_value - F.coalesce(baseline, log_value)

    price, quantity, amount = (
        F.col(name).cast("double") for name in ("price", "quantity", "total_amount")
    )
    features = {
        "price": (price, log_ratio_to_baseline("price")),
        "quantity": (quantity, F.asinh(quantity)),
        "discount": (
            price + quantity + amount,
            1 - F.try_divide(amount, price * quantity),
        ),
        "amount": (amount, F.asinh(amount)),
        "buyer": (amount, log_ratio_to_baseline("total_amount")),
    }
    return {
        name: F.when(inputs.isNull(), _MISSING_BIN)
        .when(value.isNull(), _IMPOSSIBLE_BIN)
        .otherwise(
            F.greatest(
                F.least(F.rint(value / _BIN_WIDTHS[name]), F.lit(_MAX_BIN)),
                F.lit(-_MAX_BIN),
            )
        )
        .cast("int")
        for name, (inputs, value) in features.items()
    }


def _surprisal_scores(counts: Mapping[int, int]) -> list[float]:
    max_count = max(counts.values(), default=0)
    return [
        math.log((max_count + 1) / (counts.get(bin_id, 0) + 1))
        for bin_id in range(-_MAX_BIN, _IMPOSSIBLE_BIN + 1)
    ]
