"""Exact co-occurrence counts for product pairs, using a single query plan for baskets of any size.

A basket is the set of products one customer bought on one day. Three optimizations limit the pair explosion
caused by very large baskets, such as a reseller's:

* Products below the minimum support are filtered out first, since they cannot be part of a frequent pair.
* The largest basket is excluded from pair generation. A frequent pair must also occur in another basket, so
  the largest one only increments the counts of pairs found elsewhere.
* Every other basket is split into chunks, and each pair of chunks forms a tile with a bounded number of pairs.
  Tiles are distributed across tasks, which pre-aggregate before the shuffle. A small basket is a single tile.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.keys import filter_not_null
from tillroll.workspace import stored

BASKET = ["customer_id", "order_date"]
CHUNK_SIZE = 64


@dataclass(frozen=True)
class Baskets:
    """Basket tables derived from orders, with the total basket ``count``.

    ``items`` has one row per basket and product. ``products`` has each product's basket count (``baskets``) and
    whether it appears in the largest basket (``in_largest``). ``paired`` has the ``size`` of every basket with
    two or more products, excluding the largest.
    """

    items: DataFrame
    products: DataFrame
    paired: DataFrame
    count: int


def build_baskets(orders: DataFrame) -> Baskets:
    """Group orders into baskets by customer and order date."""
    items = (
        filter_not_null(orders, *BASKET, "product_id")
        .select(*BASKET, "product_id")
        .distinct()
    )
    items = stored(items, "basket-items")
    sizes = stored(
        items.groupBy(*BASKET).agg(F.count("*").alias("size")), "basket-sizes"
    )
    epoch_day = F.unix_date("order_date")
    count, largest_basket = sizes.agg(
        F.count("*"), F.max(F.struct("size", "customer_id", epoch_day))
    ).first()
    _, customer_id, largest_basket_day = largest_basket or (0, "", 0)
    is_largest = (F.col("customer_id") == customer_id) & (
        epoch_day == largest_basket_day
    )
    products = items.groupBy("product_id").agg(
        F.count("*").alias("baskets"), F.bool_or(is_largest).alias("in_largest")
    )
    return Baskets(
        items,
        stored(products, "basket-products"),
        sizes.filter((F.col("size") > 1) & ~is_largest),
        count,
    )


def shared_baskets(baskets: Baskets, min_shared: int) -> DataFrame:
    """Return product pairs ``a`` < ``b`` that co-occur in at least ``min_shared`` baskets.

    ``shared`` is the co-occurrence count; ``a_baskets`` and ``b_baskets`` are the per-product basket counts.
    """
    if min_shared < 2:
        raise ValueError("a pair must share at least two baskets")
    frequent_products = baskets.products.filter(F.col("baskets") >= min_shared)
    items = baskets.items.join(frequent_products, "product_id", "left_semi").join(
        baskets.paired, BASKET
    )
    pairs = _count_pairs(items).filter(F.col("shared") >= min_shared - 1)
    for side in ("a", "b"):
        pairs = pairs.join(
            frequent_products.toDF(side, f"{side}_baskets", f"{side}_in_largest"), side
        )
    support = F.col("shared") + (F.col("a_in_largest") & F.col("b_in_largest")).cast(
        "int"
    )
    return pairs.filter(support >= min_shared).select(
        "a", "b", support.alias("shared"), "a_baskets", "b_baskets"
    )


def _count_pairs(items: DataFrame) -> DataFrame:
    num_chunks = F.ceil(F.col("size") / CHUNK_SIZE)
    tile = F.col("tile")
    chunk = F.pmod(F.xxhash64("product_id"), num_chunks)
    # Group by a struct so the aggregation does not reuse the upstream join's partitioning. Reusing it would
    # prevent Spark from splitting that join's skewed keys and leave all of a basket's tiles in one task.
    tile_coords = [
        F.least(chunk, "met").alias("low"),
        F.greatest(chunk, "met").alias("high"),
    ]
    tiles = (
        items.withColumn("met", F.explode(F.sequence(F.lit(0), num_chunks - 1)))
        .withColumn("tile", F.struct(*BASKET, *tile_coords))
        .groupBy("tile")
        .agg(
            *(
                F.collect_list(F.when(chunk == tile[key], F.col("product_id"))).alias(
                    key
                )
                for key in ("low", "high")
            )
        )
    )
    return (
        tiles.select(
            (tile.low < tile.high).alias("two_chunks"),
            "high",
            F.explode("low").alias("one"),
        )
        .select("two_chunks", "one", F.explode("high").alias("other"))
        .filter(F.col("two_chunks") | (F.col("one") < F.col("other")))
        .groupBy(
            F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b")
        )
        .agg(F.count("*").alias("shared"))
    )
