"""Shipping reports: delivery times and orders in transit."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_label, month_start
from tillroll.functions.measures import sum_money
from tillroll.operators.keys import filter_not_null, distinct_orders
from tillroll.operators.ordering import exact_percentiles
from tillroll.schema import MONEY

_DELIVERY_PERCENTS = {"p50_days": 50, "p90_days": 90, "p99_days": 99}


def delivery_percentiles(orders: DataFrame) -> DataFrame:
    """Compute the mean and exact p50, p90 and p99 delivery times per region and month."""
    valid_orders = filter_not_null(orders, "order_date").filter(
        F.col("delivery_time_days") >= 0
    )
    deliveries = distinct_orders(
        valid_orders.withColumn("month", month_start()),
        "region",
        "month",
        "delivery_time_days",
    )
    return exact_percentiles(
        deliveries, ["region", "month"], "delivery_time_days", _DELIVERY_PERCENTS
    ).select(
        "region",
        month_label("month").alias("month"),
        F.col("value_count").alias("order_count"),
        F.col("mean").alias("mean_days"),
        *_DELIVERY_PERCENTS,
    )


def orders_in_transit(orders: DataFrame) -> DataFrame:
    """Compute the count and value of orders placed but not yet delivered, per region and day.

    Each order contributes a positive delta on its order date and a negative one on its delivery date. The
    balance is the running sum of these deltas, so a long delivery costs no more to process than a short one.
    """
    shipped_orders = filter_not_null(orders, "order_date").filter(
        F.col("delivery_time_days") > 0
    )
    shipments = (
        distinct_orders(
            shipped_orders, "region", "order_date", "delivery_time_days", "total_amount"
        )
        .groupBy("region", "order_date", "delivery_time_days")
        .agg(F.count("*").alias("orders"), sum_money().alias("value"))
    )
    order_event = F.struct(F.col("order_date").alias("day"), F.lit(1).alias("sign"))
    delivery_event = F.struct(
        F.date_add("order_date", "delivery_time_days").alias("day"),
        F.lit(-1).alias("sign"),
    )
    daily_deltas = (
        shipments.select("*", F.inline(F.array(order_event, delivery_event)))
        .groupBy("region", "day")
        .agg(
            *(
                F.sum(F.col(name) * F.col("sign")).alias(name)
                for name in ("orders", "value")
            )
        )
    )
    region_window = Window.partitionBy("region").orderBy("day")
    in_transit = daily_deltas.select(
        "region",
        "day",
        F.date_sub(F.lead("day").over(region_window), 1).alias("unchanged_until"),
        F.sum("orders").over(region_window).alias("order_count"),
        F.sum("value").over(region_window).cast(MONEY).alias("order_value"),
    )
    return in_transit.filter(F.col("order_count") > 0).select(
        "region",
        F.explode(F.sequence("day", "unchanged_until")).alias("transit_date"),
        "order_count",
        "order_value",
    )
