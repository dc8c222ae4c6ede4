"""Product recommendations that combine overall popularity with affinity to each customer's purchases.

This is an item-to-item model (Deshpande and Karypis, 2004). Two products co-occur when a customer first buys
them on the same day. Each customer therefore counts at most once per pair, so resellers don't bias the model.

A best seller's buyers and neighbours both grow with the data, so their full cross product is never computed. As in
the threshold algorithm (Fagin, Lotem and Naor, 2003), affinities are read in descending order, and only to the depth
needed to prove that a customer's top products are within a small candidate set. The remaining affinities are then
looked up for the candidates whose ranking they could change.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.models.shortlists import PURCHASED_SENTINEL, CANDIDATE_SCHEMA, Shortlist
from tillroll.operators.keys import filter_not_null
from tillroll.operators.ordering import (
    descending_by,
    top_n_per_group,
    with_running_totals,
)
from tillroll.operators.pairs import build_baskets, shared_baskets
from tillroll.workspace import stored

# Pseudo-count added to a product's buyer count to shrink the affinities of rarely bought products.
_PRIOR_BUYERS = 5
# Weight of personalized affinity relative to overall popularity.
_TASTE = 0.75
# The first pass searches to depth n + _SPARE_PLACES; each later pass multiplies the depth by _DEEPENING.
_SPARE_PLACES = 5
_DEEPENING = 16
_CANDIDATES_PER_TASK = 500_000
# Broadcast up to this many affinities of the most popular products to avoid shuffling them with every purchase.
_BROADCAST_PULLS = 200_000


def recommend(orders: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` products that each customer hasn't bought, or all of them if there are fewer.

    A product's score is its share of all purchases plus its weighted mean affinity to the customer's products.
    The result is identical to scoring every product for every customer.
    """
    purchases = filter_not_null(
        orders, "customer_id", "product_id", "order_date"
    ).groupBy("customer_id", "product_id")
    purchases = stored(
        purchases.agg(F.min("order_date").alias("order_date")), "purchases"
    )
    catalogue = stored(_rank_by_popularity(purchases), "catalogue")
    affinities = stored(_compute_affinities(purchases, catalogue), "pulls")
    recommendations = reduce(
        DataFrame.unionByName,
        _recommendations_by_pass(purchases, catalogue, affinities, n),
    )
    # The join is skewed towards a few best sellers. A shuffle hash join avoids sorting those partitions.
    return recommendations.join(catalogue.hint("shuffle_hash"), "rank").select(
        "customer_id", "position", "product_id"
    )


def _rank_by_popularity(purchases: DataFrame) -> DataFrame:
    """Return each product's ``buyers`` count, 1-based popularity ``rank`` and ``share`` of all purchases."""
    ranked = with_running_totals(
        purchases.groupBy("product_id").agg(F.count("*").alias("buyers")),
        descending_by("buyers", "product_id"),
        {"rows": F.lit(1), "buyers": F.col("buyers")},
    )
    share = F.col("buyers") / F.col("all_buyers")
    return ranked.select(
        "product_id",
        "buyers",
        F.col("running_rows").alias("rank"),
        share.alias("share"),
    )


def _compute_affinities(purchases: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute each product's affinity (``pull``) to each of its neighbours.

    Affinity is the share of the product's buyers who bought both, in excess of chance. ``rank`` and ``share``
    describe the neighbour, and ``place`` is its 1-based position by descending affinity within the product.
    """
    baskets = build_baskets(purchases)
    expected_count = (
        F.col("a_baskets").cast("double") * F.col("b_baskets") / baskets.count
    )
    directed_pairs = F.stack(F.lit(2), "a", "a_baskets", "b", "b", "b_baskets", "a")
    affinity_window = Window.partitionBy("product_id").orderBy(
        *descending_by("pull", "rank")
    )
    return (
        shared_baskets(baskets, min_shared=2)
        .withColumn(
            "excess", F.col("shared") - expected_count - F.sqrt(expected_count) - 1
        )
        .filter(F.col("excess") > 0)
        .select("excess", directed_pairs.alias("own", "votes", "other"))
        .join(catalogue, F.col("other") == F.col("product_id"))
        .select(
            F.col("own").alias("product_id"),
            "rank",
            "share",
            (F.col("excess") / (F.col("votes") + _PRIOR_BUYERS)).alias("pull"),
        )
        .withColumn("place", F.row_number().over(affinity_window))
    )


def _recommendations_by_pass(
    purchases: DataFrame, catalogue: DataFrame, pulls: DataFrame, n: int
) -> Iterator[DataFrame]:
    """Yield recommendations for the customers resolved in each pass, increasing the search depth between passes.

    All customers are resolved once the depth covers the longest affinity list.
    """
    depth = n + _SPARE_PLACES
    shares = _shares_by_rank(catalogue)
    while True:
        shortlist = Shortlist(n, depth, _TASTE, *shares)
        purchase_affinities = _with_top_affinities(purchases, catalogue, pulls, depth)
        candidates = stored(
            purchase_affinities.mapInArrow(shortlist.contenders, CANDIDATE_SCHEMA),
            "contenders",
        )
        # If the last product on a customer's shortlist can still reach the top n, so might one outside it.
        unresolved = stored(
            candidates.filter(F.col("position") == depth).select("customer_id"),
            "unsettled",
        )
        resolved = candidates.join(unresolved, "customer_id", "left_anti")
        remaining = _remaining_affinities(
            resolved.filter("close"), purchases, pulls, depth
        )
        combined = _repartition_by_candidate_count(
            remaining.union(resolved.select(*remaining.columns)), candidates.count()
        )
        total_affinities = combined.groupBy("customer_id", "rank", "share").agg(
            F.sum("pull").alias("pull")
        )
        yield _select_top_candidates(total_affinities, n).select(
            "customer_id", "position", "rank"
        )
        if unresolved.isEmpty():
            return
        purchases = stored(
            purchases.join(unresolved, "customer_id", "left_semi"),
            "unsettled-purchases",
        )
        depth *= _DEEPENING


def _shares_by_rank(catalogue: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximum rank and the purchase share for each distinct buyer count.

    The result is small enough to collect: k distinct counts require at least k * k / 2 purchases.
    """
    rows = sorted(
        catalogue.groupBy("share")
        .agg(F.max("rank").alias("rank"))
        .select("rank", "share")
        .collect()
    )
    return np.array([row.rank for row in rows], np.int64), np.array(
        [row.share for row in rows], np.float64
    )


def _with_top_affinities(
    purchases: DataFrame, catalogue: DataFrame, pulls: DataFrame, depth: int
) -> DataFrame:
    """Join each purchase to its product's top ``depth`` affinities, in the format :class:`Shortlist` expects."""
    affinity_rank = F.col("place")
    top_affinities = (
        pulls.filter(affinity_rank <= depth + 1)
        .groupBy("product_id")
        .agg(
            F.collect_list(
                F.when(affinity_rank <= depth, F.struct("rank", "pull"))
            ).alias("neighbours"),
            F.max(F.when(affinity_rank > depth, F.col("pull"))).alias("next_pull"),
        )
    )
    affinity_struct = F.struct(
        F.array_prepend(F.coalesce("neighbours.rank", F.array()), F.col("rank")).alias(
            "ranks"
        ),
        F.array_prepend(
            F.coalesce("neighbours.pull", F.array()), PURCHASED_SENTINEL
        ).alias("pulls"),
        F.coalesce("next_pull", F.lit(0.0)).alias("unread"),
    )
    products = catalogue.join(top_affinities, "product_id", "left").select(
        "product_id", "rank", affinity_struct.alias("listed")
    )
    products = stored(products, "strongest-pulls")
    best_sellers = products.filter(F.col("rank") <= _BROADCAST_PULLS // depth)
    best_sellers = F.broadcast(
        best_sellers.select("product_id", F.col("listed").alias("known"))
    )

    long_tail = purchases.join(best_sellers, "product_id", "left_anti").join(
        products.hint("shuffle_hash"), "product_id"
    )
    combined = long_tail.unionByName(
        purchases.join(best_sellers, "product_id", "left_semi"),
        allowMissingColumns=True,
    )
    purchase_count, customer_count = purchases.agg(
        F.count("*"), F.approx_count_distinct("customer_id")
    ).first()
    return (
        _repartition_by_candidate_count(
            combined, min(purchase_count * depth, customer_count * _CANDIDATES_PER_TASK)
        )
        .join(best_sellers, "product_id", "left")
        .withColumn("listed", F.coalesce("listed", "known"))
        .select("customer_id", F.lit(1).cast("bigint").alias("owns"), "listed.*")
        .sortWithinPartitions("customer_id")
    )


def _remaining_affinities(
    candidates: DataFrame, purchases: DataFrame, pulls: DataFrame, depth: int
) -> DataFrame:
    """Return the contribution of each affinity beyond ``depth`` to a candidate's mean affinity for a customer."""
    truncated_products = stored(
        pulls.filter(F.col("place") == depth + 1).select("product_id"),
        "with-more-pulls",
    )
    # Lookups are skewed towards pairs of a few best sellers. A shuffle hash join avoids sorting those partitions.
    return (
        purchases.join(truncated_products, "product_id", "left_semi")
        .join(candidates.select("customer_id", "owns", "rank"), "customer_id")
        .join(
            pulls.filter(F.col("place") > depth).hint("shuffle_hash"),
            ["product_id", "rank"],
        )
        .select(
            "customer_id",
            "rank",
            "share",
            (F.col("pull") / (F.col("owns") + 1)).alias("pull"),
        )
    )


def _select_top_candidates(candidates: DataFrame, n: int) -> DataFrame:
    # Cast to single precision so that rounding errors from summation order don't break ties between equal scores.
    score = (F.col("share") + F.col("pull") * _TASTE).cast("float")
    return top_n_per_group(
        candidates.withColumn("score", score),
        ["customer_id"],
        n,
        descending_by("score", "rank"),
    )


def _repartition_by_candidate_count(rows: DataFrame, candidates: int) -> DataFrame:
    """Repartition by customer, sizing partitions by candidate count because shuffle size is a poor proxy for it."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(parallelism, math.ceil(candidates / _CANDIDATES_PER_TASK)), "customer_id"
    )
