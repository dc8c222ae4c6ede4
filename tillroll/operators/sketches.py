"""Approximate aggregations using mergeable sketches, where exact results would require shuffling every order."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_label, month_start
from tillroll.functions.measures import distinct_sketch, sum_units
from tillroll.operators.keys import filter_not_null
from tillroll.schema import ORDER_TYPES

_DISTINCT_COUNT_COLUMNS = {
    "distinct_orders": "order_id",
    "distinct_customers": "customer_id",
    "distinct_products": "product_id",
}
_GRAINS = {
    "category_month": ("category", "month"),
    "category": ("category",),
    "month": ("month",),
    "all": (),
}

# KLL sketch size (Karnin, Lang and Liberty, 2016) for a rank error of about 0.02%.
_QUANTILE_SKETCH_SIZE = 16_384


def distinct_summary(orders: DataFrame) -> DataFrame:
    """Estimate distinct orders, customers and products per category and month, with subtotals.

    Sketches are built once per category and month, then merged to compute the subtotals.
    """
    sketches = (
        orders.groupBy("category", month_start().alias("month"))
        .agg(
            F.count("*").alias("rows"),
            *(
                distinct_sketch(key).alias(name)
                for name, key in _DISTINCT_COUNT_COLUMNS.items()
            ),
        )
        .withColumn("month", month_label("month"))
    )
    grouping_sets = [
        F.struct(
            F.lit(grain).alias("grain"),
            *(
                F.when(F.lit(name in dimensions), F.col(name)).alias(name)
                for name in ("category", "month")
            ),
        )
        for grain, dimensions in _GRAINS.items()
    ]
    placeholder_row = orders.sparkSession.range(1, numPartitions=1).select(
        F.lit("all").alias("grain")
    )
    return (
        sketches.select(
            F.inline(F.array(*grouping_sets)), "rows", *_DISTINCT_COUNT_COLUMNS
        )
        .unionByName(placeholder_row, allowMissingColumns=True)
        .groupBy("grain", "category", "month")
        .agg(
            sum_units("rows").alias("row_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name, True)).alias(name)
                for name in _DISTINCT_COUNT_COLUMNS
            ),
        )
    )


def daily_buyer_sketches(orders: DataFrame) -> DataFrame:
    """Build one HLL sketch of ``buyers`` per region and order_date."""
    return (
        filter_not_null(orders, "customer_id", "order_date")
        .groupBy("region", "order_date")
        .agg(distinct_sketch("customer_id").alias("buyers"))
    )


def rolling_buyers(
    sketches: DataFrame, window_sizes: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct buyers over rolling windows of ``window_sizes`` days by merging daily sketches.

    A day may have multiple overlapping sketches, so new loads can simply be appended.
    """
    daily_sketches = sketches.groupBy("region", "order_date").agg(
        F.hll_union_agg("buyers").alias("buyers")
    )
    region_window = Window.partitionBy("region").orderBy("day_number")

    def estimate_buyers(window_size: int) -> Column:
        merged = F.hll_union_agg("buyers").over(
            region_window.rangeBetween(1 - window_size, 0)
        )
        return F.hll_sketch_estimate(merged).alias(f"buyers_{window_size}d")

    indexed_sketches = daily_sketches.withColumn(
        "day_number", F.unix_date("order_date")
    )
    return indexed_sketches.select(
        "region", "order_date", *map(estimate_buyers, window_sizes)
    )


def order_value_quantiles(
    orders: DataFrame, percentiles: Sequence[int] = (25, 50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of total_amount per category. Results are observed values, never interpolated."""
    cents = (F.col("total_amount") * 100).cast("bigint")
    sketches = (
        filter_not_null(orders, "total_amount")
        .groupBy("category")
        .agg(
            F.count("*").alias("order_count"),
            F.kll_sketch_agg_bigint(cents, _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    quantiles = F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit([percentile / 100 for percentile in percentiles])
    )
    cents_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), quantiles)
    return sketches.select(
        "*", F.explode(cents_by_percentile).alias("percentile", "cents")
    ).select(
        "category",
        "percentile",
        "order_count",
        (F.col("cents") * Decimal("0.01"))
        .cast(ORDER_TYPES["total_amount"])
        .alias("amount"),
    )
