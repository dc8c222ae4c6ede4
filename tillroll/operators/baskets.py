"""Market basket analysis and purchase sequence analysis."""

import math
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.graph import connected_components, page_rank
from tillroll.operators.keys import filter_not_null, distinct_orders, prefilter_by_keys
from tillroll.operators.ordering import (
    descending_by,
    consecutive_value_pairs,
    top_n_per_group,
)
from tillroll.operators.pairs import BASKET, Baskets, shared_baskets
from tillroll.workspace import ScratchSpace, stored


def top_co_purchases(baskets: Baskets, n: int = 5, min_shared: int = 2) -> DataFrame:
    """Return each product's top ``n`` co-purchased products by shared basket count, with confidence and lift."""
    pairs = shared_baskets(baskets, min_shared)
    directions = [
        F.struct(
            F.col(antecedent).alias("product_id"),
            F.col(consequent).alias("companion_id"),
            (F.col("shared") / F.col(f"{antecedent}_baskets")).alias("confidence"),
        )
        for antecedent, consequent in ("ab", "ba")
    ]
    expected_shared = (
        F.col("a_baskets").cast("double") * F.col("b_baskets") / baskets.count
    )
    directed_pairs = pairs.select(
        F.inline(F.array(*directions)),
        F.col("shared").alias("shared_baskets"),
        (F.col("shared") / expected_shared).alias("lift"),
    )
    return top_n_per_group(
        directed_pairs,
        ["product_id"],
        n,
        descending_by("shared_baskets", "companion_id"),
    ).select(
        "product_id", "position", "companion_id", "shared_baskets", "confidence", "lift"
    )


def find_frequent_itemsets(
    baskets: Baskets, min_baskets: int = 5, support_denominator: int = 10_000
) -> DataFrame:
    """Find all frequent itemsets of two or more products.

    An itemset must occur in at least ``min_baskets`` baskets and have support of at least
    ``1 / support_denominator``. Itemsets are extended one product at a time, from least to most frequent.
    Only products that form a frequent pair with the last item are tried, so the number of candidate
    extensions does not depend on basket size.
    """
    min_count = max(min_baskets, math.ceil(baskets.count / support_denominator))
    frequent_products = stored(
        baskets.products.filter(F.col("baskets") >= min_count), "frequent-products"
    )
    items = prefilter_by_keys(baskets.items, frequent_products, ["product_id"])
    pairs = stored(
        _orient_pairs_by_frequency(
            shared_baskets(
                replace(baskets, items=items, products=frequent_products), min_count
            )
        ),
        "partners",
    )
    itemset_levels = [
        pairs.select(F.array("product_id", "partner").alias("members"), "basket_count")
    ]
    with ScratchSpace() as scratch:
        # Only baskets with at least three frequent products can contain an itemset larger than a pair.
        eligible_baskets = scratch.store(
            items.groupBy(*BASKET).count().filter(F.col("count") >= 3), "roomy-baskets"
        )
        items = scratch.store(
            items.join(eligible_baskets, BASKET, "left_semi"), "roomy-items"
        )
        candidates = frequent = _extend_itemsets(
            items.withColumn("members", F.array("product_id")), pairs, items
        )
        # Apriori property: a frequent itemset of size k + 1 has k + 1 frequent subsets of size k.
        while itemset_levels[-1].count() > len(itemset_levels) + 1:
            candidates = scratch.replace(
                candidates, _extend_itemsets(frequent, pairs, items), "set-holdings"
            )
            counts = candidates.groupBy("members").agg(
                F.count("*").alias("basket_count")
            )
            itemset_levels.append(
                stored(
                    counts.filter(F.col("basket_count") >= min_count), "frequent-sets"
                )
            )
            frequent = candidates.join(itemset_levels[-1], "members", "left_semi")
    return reduce(DataFrame.unionByName, itemset_levels).select(
        F.sort_array("members").alias("products"),
        F.size("members").alias("set_size"),
        "basket_count",
        (F.col("basket_count") / baskets.count).alias("support"),
    )


def _extend_itemsets(
    basket_itemsets: DataFrame, pairs: DataFrame, items: DataFrame
) -> DataFrame:
    """Extend each basket's itemsets by one product from that basket; product_id is an itemset's last item."""
    members = F.array_append("members", F.col("partner")).alias("members")
    candidates = basket_itemsets.join(pairs, "product_id").select(
        *BASKET, members, F.col("partner").alias("product_id")
    )
    return candidates.join(items, [*BASKET, "product_id"], "left_semi")


def _orient_pairs_by_frequency(pairs: DataFrame) -> DataFrame:
    """Orient each pair from the less frequent product_id to the more frequent ``partner``."""
    is_a_first = F.col("a_baskets") <= F.col("b_baskets")
    return pairs.select(
        F.when(is_a_first, F.col("a")).otherwise(F.col("b")).alias("product_id"),
        F.when(is_a_first, F.col("b")).otherwise(F.col("a")).alias("partner"),
        F.col("shared").alias("basket_count"),
    )


def product_families(
    baskets: Baskets, min_shared: int = 2, min_jaccard_pct: int = 5
) -> DataFrame:
    """Assign each product to a family: its connected component in the co-purchase graph.

    Two products are connected if they share at least ``min_shared`` baskets and their Jaccard similarity
    is at least ``min_jaccard_pct`` percent. The family ID is the smallest product_id in the component.
    """
    union_count = F.col("a_baskets") + F.col("b_baskets") - F.col("shared")
    edges = shared_baskets(baskets, min_shared).filter(
        F.col("shared") * 100 >= union_count * min_jaccard_pct
    )
    components = connected_components(edges.select("a", "b")).toDF(
        "product_id", "family_id"
    )
    family_sizes = stored(
        components.groupBy("family_id").agg((F.count("*") + 1).alias("family_size")),
        "families",
    )
    return (
        baskets.products.join(components, "product_id", "left")
        .withColumn("family_id", F.coalesce("family_id", "product_id"))
        .join(family_sizes, "family_id", "left")
        .select(
            "product_id",
            "family_id",
            F.coalesce("family_size", F.lit(1)).alias("family_size"),
        )
    )


def purchase_transitions(orders: DataFrame) -> DataFrame:
    """Count (as ``weight``) how often a customer's next order after ``source`` was a different product ``target``."""
    purchases = distinct_orders(
        filter_not_null(orders, *BASKET, "product_id"), *BASKET, "product_id"
    )
    return (
        consecutive_value_pairs(
            purchases, ["customer_id"], ["order_date", "order_id"], "product_id"
        )
        .filter(F.col("earlier") != F.col("later"))
        .groupBy(F.col("earlier").alias("source"), F.col("later").alias("target"))
        .agg(F.count("*").alias("weight"))
    )


def next_purchase_rank(orders: DataFrame) -> DataFrame:
    """Compute each product's PageRank (long-run visit probability) in the purchase transition graph."""
    products = (
        filter_not_null(orders, *BASKET, "product_id")
        .select(F.col("product_id").alias("node"))
        .distinct()
    )
    return page_rank(products, purchase_transitions(orders)).withColumnRenamed(
        "node", "product_id"
    )
