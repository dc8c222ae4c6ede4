"""Market basket and purchase sequence queries."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import baskets
from tillroll.operators.pairs import build_baskets
from tillroll.sources.tables import shop_orders

_BASKET_TABLES = """
items AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, order_date) AS basket, product_id
    FROM shop_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND product_id IS NOT NULL),
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM items),
pairs AS (
    SELECT one.product_id, other.product_id AS companion_id, one.baskets, other.baskets AS companion_baskets,
        count(*) AS shared_baskets
    FROM counted one JOIN counted other ON one.basket = other.basket AND one.product_id <> other.product_id
    GROUP BY ALL HAVING shared_baskets >= 2)"""


def products_bought_together(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each product's top five co-purchases (same customer, same day)."""
    return baskets.top_co_purchases(build_baskets(shop_orders(spark, sf_dir)))


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH {_BASKET_TABLES}
SELECT product_id,
    row_number() OVER (PARTITION BY product_id ORDER BY shared_baskets DESC, companion_id)::INT AS position,
    companion_id, shared_baskets, shared_baskets / baskets AS confidence,
    confidence / (companion_baskets / (SELECT max(basket) FROM items)) AS lift
FROM pairs QUALIFY position <= 5
"""


def frequent_product_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find all frequent itemsets of two or more products."""
    return baskets.find_frequent_itemsets(build_baskets(shop_orders(spark, sf_dir)))


FREQUENT_PRODUCT_SETS_SQL = f"""
WITH RECURSIVE {_BASKET_TABLES},
held AS (
    SELECT basket, [product_id] AS products, max(basket) OVER () AS all_baskets FROM items
    UNION ALL
    SELECT basket, list_append(products, product_id) AS larger, all_baskets
    FROM held JOIN items USING (basket) WHERE product_id > products[-1]
    QUALIFY count(*) OVER (PARTITION BY larger) >= greatest(5, all_baskets / 10000))
SELECT products, len(products)::INT AS set_size, count(*) AS basket_count, count(*) / all_baskets AS support
FROM held WHERE len(products) >= 2 GROUP BY products, all_baskets
"""


def product_families(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group products into families: the connected components of the co-purchase graph."""
    return baskets.product_families(build_baskets(shop_orders(spark, sf_dir)))


PRODUCT_FAMILIES_SQL = f"""
WITH RECURSIVE {_BASKET_TABLES},
links AS (SELECT * FROM pairs WHERE 20 * shared_baskets >= baskets + companion_baskets - shared_baskets),
reached AS (
    SELECT DISTINCT product_id, product_id AS origin FROM items
    UNION
    SELECT companion_id, origin FROM reached JOIN links USING (product_id) WHERE origin < companion_id)
SELECT *, count(*) OVER (PARTITION BY family_id) AS family_size
FROM (SELECT product_id, min(origin) AS family_id FROM reached GROUP BY product_id)
"""


def next_purchase_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score products by their long-run probability in the graph of transitions between consecutive purchases."""
    return baskets.next_purchase_rank(shop_orders(spark, sf_dir))
