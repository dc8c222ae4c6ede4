"""Reproducible synthetic sales data of any size, for load tests and demos."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.draws import RowRandomGenerator
from tillroll.functions.measures import net_amount
from tillroll.schema import (
    ALLOWED_VALUES,
    ID_PREFIXES,
    ORDER_TYPES,
    PRICE_RANGE_BY_CATEGORY,
    VALID_RANGES,
)

DEFAULT_ROWS = 500_000
DEFAULT_SEED = 42

# Documented distribution parameters not covered by the schema's ranges and allowed values.
FIRST_ORDER = 100_000
FIRST_CUSTOMER = 10_000
FIRST_PRODUCT = 200_000
DISCOUNTS = ("0.00", "0.05", "0.10", "0.15", "0.20", "0.25", "0.30")
QUANTITY_WEIGHTS = {1: 55, 2: 25, 3: 10, 4: 6, 5: 4}
RETURNED_WEIGHTS = {"Yes": 5, "No": 95}
PROFIT_PERCENT_RANGE = (-10, 40)

# About 100 MB of CSV.
_ROWS_PER_TASK = 1_000_000


def generate_sales(
    spark: SparkSession,
    num_rows: int = DEFAULT_ROWS,
    seed: int = DEFAULT_SEED,
    products: int = 5_000,
    customers: int = 20_000,
) -> DataFrame:
    """Generate ``num_rows`` valid orders. Output is deterministic for a given seed, regardless of partitioning.

    ``products`` and ``customers`` are the maximum ID offsets from ``FIRST_PRODUCT`` and ``FIRST_CUSTOMER``.
    """
    if num_rows < 0:
        raise ValueError(f"the number of rows can't be negative: {num_rows}")
    rng = RowRandomGenerator(F.col("id"), seed)
    start_date, end_date = VALID_RANGES["order_date"]
    numeric_ids = {
        "order_id": F.col("id") + FIRST_ORDER,
        "customer_id": rng.integer(
            "customer_id", FIRST_CUSTOMER, FIRST_CUSTOMER + customers
        ),
        "product_id": rng.integer(
            "product_id", FIRST_PRODUCT, FIRST_PRODUCT + products
        ),
    }
    day_offset = rng.integer("order_date", 0, (end_date - start_date).days).cast("int")
    independent_cols = {
        "discount": rng.choice(
            "discount", [Decimal(discount) for discount in DISCOUNTS]
        ),
        "quantity": rng.weighted("quantity", QUANTITY_WEIGHTS),
        "order_date": F.date_add(F.lit(start_date), day_offset),
        "returned": rng.weighted("returned", RETURNED_WEIGHTS),
        "shipping_cost": rng.amount("shipping_cost", *VALID_RANGES["shipping_cost"]),
    }
    for name, numeric_id in numeric_ids.items():
        independent_cols[name] = F.concat(
            F.lit(ID_PREFIXES[name]), numeric_id.cast("string")
        )
    for name in ("category", "payment_method", "region", "customer_gender"):
        independent_cols[name] = rng.choice(name, ALLOWED_VALUES[name])
    for name in ("delivery_time_days", "customer_age"):
        independent_cols[name] = rng.integer(name, *VALID_RANGES[name])

    profit_rate = rng.amount("profit_margin", *PROFIT_PERCENT_RANGE) * Decimal("0.01")
    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_rows // _ROWS_PER_TASK
    )
    return (
        spark.range(num_rows, numPartitions=num_partitions)
        .withColumns(independent_cols)
        .withColumn("price", _random_price(rng))
        .withColumn("total_amount", net_amount().cast(ORDER_TYPES["total_amount"]))
        .withColumn("profit_margin", F.col("total_amount") * profit_rate)
        .select(
            *(F.col(name).cast(data_type) for name, data_type in ORDER_TYPES.items())
        )
    )


def _random_price(rng: RowRandomGenerator) -> Column:
    """Sample a price uniformly from the range for the row's category."""
    price_ranges = F.map_from_arrays(
        F.lit(list(PRICE_RANGE_BY_CATEGORY)),
        F.lit([list(bounds) for bounds in PRICE_RANGE_BY_CATEGORY.values()]),
    )
    bounds = price_ranges[F.col("category")]
    return rng.amount("price", bounds[0], bounds[1])
