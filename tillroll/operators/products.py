"""Product reports: monthly best sellers, ABC classification, return rates, discounts and price history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_label, month_start
from tillroll.functions.measures import is_returned, ratio, sum_money
from tillroll.operators.keys import filter_not_null, distinct_orders, split_skewed_keys
from tillroll.operators.ordering import (
    descending_by,
    top_n,
    top_n_per_group,
    with_running_totals,
)
from tillroll.workspace import stored

# Z-score for a 95% confidence interval.
_Z_SCORE = 1.96


def monthly_best_sellers(orders: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` products per category and month, with their rank in that category the previous month.

    The previous rank may exceed ``n``. To avoid ranking a full month, it is computed by counting the products
    ranked at or above each top product, so each total is compared with at most ``n`` rows.
    """
    totals = (
        filter_not_null(orders, "product_id", "category", "order_date", "quantity")
        .groupBy(month_start().alias("month"), "category", "product_id")
        .agg(F.sum("quantity").alias("total_quantity"))
        .filter(F.col("total_quantity") > 0)
    )
    totals = stored(totals, "monthly-totals")
    sort_order = descending_by("total_quantity", "product_id")
    top_products = stored(
        top_n_per_group(totals, ["month", "category"], n, sort_order), "leaders"
    )

    previous_totals = totals.withColumn("month", F.add_months("month", 1))
    join_keys = ["month", "category", "product_id"]
    top_previous_totals = stored(
        previous_totals.join(top_products, join_keys, "left_semi"), "leaders-before"
    )
    peer_totals = previous_totals.withColumnsRenamed(
        {"product_id": "rival_id", "total_quantity": "rival_quantity"}
    )
    ranks_at_or_above = (F.col("rival_quantity") > F.col("total_quantity")) | (
        (F.col("rival_quantity") == F.col("total_quantity"))
        & (F.col("rival_id") <= F.col("product_id"))
    )
    # Grouping by a struct forces a new shuffle, which lets Spark split a skewed month in the join.
    previous_ranks = (
        peer_totals.join(top_previous_totals, ["month", "category"])
        .groupBy(F.struct(*join_keys).alias("leader"))
        .agg(F.count_if(ranks_at_or_above).cast("int").alias("previous_position"))
        .select("leader.*", "previous_position")
    )
    return top_products.join(previous_ranks, join_keys, "left").select(
        month_label("month").alias("month"),
        "category",
        "position",
        "product_id",
        "total_quantity",
        "previous_position",
    )


def abc_classes(
    orders: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by cumulative revenue share.

    Products are in class A until the share reaches ``a_percent``, B until it reaches ``b_percent``, then C.
    """
    product_revenue = (
        filter_not_null(orders, "product_id")
        .groupBy("product_id")
        .agg(sum_money().alias("revenue"))
        .filter(F.col("revenue") > 0)
    )
    ranked = with_running_totals(
        product_revenue,
        descending_by("revenue", "product_id"),
        {"rows": F.lit(1), "revenue": F.col("revenue")},
    )
    scaled_prior = (F.col("running_revenue") - F.col("revenue")) * 100
    total = F.col("all_revenue")
    abc_class = (
        F.when(scaled_prior < total * a_percent, "A")
        .when(scaled_prior < total * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        "revenue",
        F.col("running_rows").alias("position"),
        ratio(F.col("running_revenue"), total).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def high_return_products(
    orders: DataFrame, n: int = 100, min_orders: int = 10
) -> DataFrame:
    """Return the top ``n`` products by the Wilson lower bound of their return rate.

    Using the lower bound keeps low-volume products from ranking highly by chance.
    """
    products = (
        distinct_orders(
            filter_not_null(orders, "product_id"),
            "product_id",
            "returned",
            "total_amount",
        )
        .groupBy("product_id")
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(is_returned()).alias("returned_count"),
            sum_money(F.when(is_returned(), F.col("total_amount"))).alias(
                "returned_revenue"
            ),
        )
        .filter((F.col("order_count") >= min_orders) & (F.col("returned_count") > 0))
        .select(
            "product_id",
            "order_count",
            "returned_count",
            _wilson_lower_bound(F.col("returned_count"), F.col("order_count")).alias(
                "rate_lower_bound"
            ),
            "returned_revenue",
        )
    )
    return top_n(products, n, descending_by("rate_lower_bound", "product_id"))


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the lower bound of the Wilson (1927) score interval for a proportion."""
    margin = (
        F.sqrt(successes * ((trials - successes) / trials) + _Z_SCORE**2 / 4) * _Z_SCORE
    )
    return (successes + _Z_SCORE**2 / 2 - margin) / (trials + _Z_SCORE**2)


def discount_profitability(orders: DataFrame) -> DataFrame:
    """Aggregate discount cost, revenue and profit by category and discount level."""
    revenue = F.col("revenue")
    return (
        orders.groupBy("category", "discount")
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(F.col("profit_margin") < 0).alias("loss_count"),
            sum_money().alias("revenue"),
            sum_money("profit_margin").alias("profit"),
            sum_money(F.col("price") * F.col("quantity") * F.col("discount")).alias(
                "discount_cost"
            ),
        )
        .withColumn(
            "margin_pct", F.when(revenue > 0, ratio(F.col("profit") * 100, revenue))
        )
    )


def price_history(orders: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history for each product.

    ``valid_from`` is inclusive; ``valid_to`` is exclusive, and null for the current price. The daily price is
    the mode of that day's orders, with ties going to the lowest price. The per-product window runs over daily
    aggregates, so even a best seller's partition has at most one row per day.
    """
    priced_orders = filter_not_null(orders, "product_id", "order_date").filter(
        F.col("price") > 0
    )
    keys = ["product_id", "order_date"]
    unskewed, skewed = split_skewed_keys(
        priced_orders.select("order_id", "product_id", "price", "order_date"), *keys
    )
    # Deduplication, counting and mode selection share a single shuffle by product and date.
    unskewed_counts = _orders_per_price(unskewed)
    skewed_counts = (
        _orders_per_price(skewed, "order_id")
        .groupBy(*keys, "price")
        .agg(F.sum("orders").alias("orders"))
    )
    daily_prices = _daily_prices(unskewed_counts).unionByName(
        _daily_prices(skewed_counts)
    )
    window = Window.partitionBy("product_id").orderBy(F.desc("valid_from"))
    price_changes = daily_prices.withColumns(
        {
            "is_change": ~F.lead("price").over(window).eqNullSafe(F.col("price")),
            "since": F.sum("orders").over(window),
        }
    ).filter("is_change")
    return price_changes.select(
        "product_id",
        "valid_from",
        F.lag("valid_from").over(window).alias("valid_to"),
        "price",
        (F.col("since") - F.lag("since", default=0).over(window)).alias("order_count"),
    )


def _orders_per_price(priced_orders: DataFrame, *extra_keys: str) -> DataFrame:
    """Count distinct order IDs per product, date, price and any extra keys.

    The count is the last ID's dense rank, minus one if a null sorts first. This needs one sort, which
    ``_daily_prices`` can reuse; ``count_distinct`` on already shuffled rows would build four hash tables in one task.
    """
    window = Window.partitionBy(
        "product_id", "order_date", "price", *extra_keys
    ).orderBy("order_id")
    running_count = F.dense_rank().over(window) - F.first(
        F.isnull("order_id").cast("int")
    ).over(window)
    return (
        priced_orders.withColumns(
            {"orders": running_count, "is_last": F.lead("price").over(window).isNull()}
        )
        .filter("is_last")
        .select("product_id", "order_date", "price", "orders")
    )


def _daily_prices(price_counts: DataFrame) -> DataFrame:
    return price_counts.groupBy(
        "product_id", F.col("order_date").alias("valid_from")
    ).agg(
        F.min(F.struct(-F.col("orders"), "price")).price.alias("price"),
        F.sum("orders").alias("orders"),
    )
