"""Per-product baselines and anomaly detection for live orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.keys import (
    broadcast_if_small,
    filter_not_null,
    distinct_orders,
    prefilter_by_keys,
)
from tillroll.operators.ordering import exact_percentiles


def median_prices(orders: DataFrame, min_orders: int = 5) -> DataFrame:
    """Compute the lower median of positive prices for each product with at least ``min_orders`` of them."""
    priced_orders = filter_not_null(orders, "product_id").filter(F.col("price") > 0)
    medians = exact_percentiles(
        distinct_orders(priced_orders, "product_id", "price"),
        ["product_id"],
        "price",
        {"usual_price": 50},
    )
    return medians.filter(F.col("value_count") >= min_orders).select(
        "product_id", "usual_price"
    )


def find_price_outliers(
    events: DataFrame, baseline_prices: DataFrame, factor: int = 3
) -> DataFrame:
    """Return events priced more than ``factor`` times above (``high``) or below (``low``) the baseline price."""
    price = F.col("price")
    baseline = F.col("usual_price")
    direction = F.when(price > baseline * factor, "high").when(
        price * factor < baseline, "low"
    )
    return (
        events.join(baseline_prices, "product_id")
        .select(
            "event_id",
            "order_id",
            "product_id",
            price,
            baseline,
            direction.alias("direction"),
        )
        .filter(F.col("direction").isNotNull())
    )


def order_shares(orders: DataFrame) -> DataFrame:
    """Compute each product's ``share`` of all orders, with add-one smoothing.

    The row with a null product_id holds the default share for a product absent from the order history.
    """
    sales = distinct_orders(filter_not_null(orders, "product_id"), "product_id").select(
        "product_id"
    )
    unseen_row = orders.sparkSession.range(1, numPartitions=1).select(
        F.lit(None).cast("string")
    )
    weights = (
        sales.union(unseen_row)
        .groupBy("product_id")
        .agg((F.count("product_id") + 1).alias("weight"))
    )
    return weights.select(
        "product_id",
        (F.col("weight") / weights.agg(F.sum("weight")).scalar()).alias("share"),
    )


def find_count_anomalies(
    counts: DataFrame,
    shares: DataFrame,
    unseen_share: float,
    min_orders: int = 5,
    min_score: float = 6,
) -> DataFrame:
    """Return order counts per window_end and product that far exceed the count expected from the product's share.

    The score is a z-score under a Poisson model, so a best seller at its baseline share is never
    flagged.
    """
    observed = F.col("order_count")
    expected = F.col("expected_count")
    window_totals = counts.groupBy("window_end").agg(
        F.sum(observed).alias("window_orders")
    )
    candidates = counts.filter(observed >= min_orders)
    return (
        candidates.join(broadcast_if_small(window_totals), "window_end")
        .join(
            prefilter_by_keys(shares, candidates, ["product_id"]), "product_id", "left"
        )
        .withColumn(
            "expected_count",
            F.coalesce("share", F.lit(unseen_share)) * F.col("window_orders"),
        )
        .withColumn("score", F.try_divide(observed - expected, F.sqrt(expected)))
        .filter(F.col("score") > min_score)
        .select("window_end", "product_id", observed, expected, "score")
    )
