"""Data quality checks for orders, input files and the live feed."""

from decimal import Decimal
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.fields import is_blank
from tillroll.functions.measures import net_amount, sum_money, sum_units
from tillroll.functions.parsing import trim_padding
from tillroll.operators.lines import product_quantities
from tillroll.schema import (
    ALLOWED_VALUES,
    ID_PREFIXES,
    MONEY,
    ORDER_COLUMNS,
    VALID_RANGES,
)
from tillroll.workspace import stored

# Tolerance that allows half a cent to be rounded in either direction.
_HALF_CENT = Decimal("0.005")


def audit_amounts(orders: DataFrame) -> DataFrame:
    """Return distinct orders whose total does not match their price, quantity and discount."""
    expected = net_amount().cast(MONEY)
    return (
        orders.filter(F.abs(F.col("total_amount") - net_amount()) > _HALF_CENT)
        .select(
            "order_id",
            "total_amount",
            expected.alias("expected_amount"),
            (F.col("total_amount") - expected).cast(MONEY).alias("difference"),
        )
        .distinct()
    )


def profile_columns(orders: DataFrame) -> DataFrame:
    """Compute exact null, distinct and invalid value counts for each order column in a single scan."""
    value_structs = [
        F.struct(
            F.col(name).cast("string").alias("value"), _in_domain(name).alias("ok")
        )
        for name in ORDER_COLUMNS
    ]
    unpivoted = orders.select(
        F.posexplode(F.array(*value_structs)).alias("index", "cell")
    ).select("index", "cell.*")
    column_indices = orders.sparkSession.range(
        len(ORDER_COLUMNS), numPartitions=1
    ).toDF("index")
    return (
        unpivoted.groupBy("index", "value", "ok")
        .count()
        .unionByName(column_indices, allowMissingColumns=True)
        .groupBy(F.lit(list(ORDER_COLUMNS))[F.col("index")].alias("column_name"))
        .agg(
            sum_units(F.when(F.col("value").isNull(), F.col("count"))).alias(
                "null_count"
            ),
            F.count("value").alias("distinct_count"),
            sum_units(F.when(~F.col("ok"), F.col("count"))).alias("invalid_count"),
        )
    )


def _in_domain(name: str) -> Column:
    """Check whether the column's value is within its documented domain."""
    value = F.col(name)
    if name in ID_PREFIXES:
        return value.rlike(rf"\A{ID_PREFIXES[name]}[0-9]+\z")
    if name in ALLOWED_VALUES:
        return value.isin(*ALLOWED_VALUES[name])
    if name in VALID_RANGES:
        return value.between(*VALID_RANGES[name])
    if name == "total_amount":
        return value > 0
    return F.lit(True)


def find_category_conflicts(orders: DataFrame) -> DataFrame:
    """Find products with multiple categories, returning the most frequent one and the totals for the others.

    Categories are normalized by trimming padding and lowercasing ASCII letters.
    """
    raw_totals = (
        orders.filter(F.col("product_id") != "")
        .groupBy("product_id", trim_padding(F.col("category")).alias("category"))
        .agg(F.count("*").alias("rows"), sum_money().alias("revenue"))
        .filter(F.col("category") != "")
    )
    normalized_totals = raw_totals.groupBy(
        "product_id",
        F.translate("category", ascii_uppercase, ascii_lowercase).alias("category"),
    ).agg(F.sum("rows").alias("rows"), sum_money("revenue").alias("revenue"))
    frequency_sort_key = F.struct(-F.col("rows"), "category")
    return (
        normalized_totals.groupBy("product_id")
        .agg(
            F.count("*").alias("category_count"),
            F.sum("rows").alias("order_count"),
            sum_money("revenue").alias("revenue"),
            F.min_by(F.struct("category", "rows", "revenue"), frequency_sort_key).alias(
                "main"
            ),
        )
        .filter(F.col("category_count") > 1)
        .select(
            "product_id",
            "category_count",
            "order_count",
            F.col("main.category").alias("main_category"),
            (F.col("order_count") - F.col("main.rows")).alias("other_orders"),
            (F.col("revenue") - F.col("main.revenue"))
            .cast(MONEY)
            .alias("other_revenue"),
        )
    )


def audit_files(numbered_lines: DataFrame) -> DataFrame:
    """Check each input file for a missing header, incorrect field counts and duplicate orders.

    An order counts as new exactly once, in the first file that contains it. A file's duplicate count is
    therefore its order lines minus its new orders, which avoids ranking each order's duplicates.
    """
    line = F.col("line")
    first_field = F.col("first_field")
    commas = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(",")))
    metadata = {
        "first_field": trim_padding(F.substring_index(line, ",", 1)),
        "blank": is_blank(line),
        "commas": commas,
    }
    # Both aggregations below need only this metadata, so the raw text is scanned once.
    lines = stored(
        numbered_lines.withColumns(metadata).select("file_name", "line_no", *metadata),
        "line-traits",
    )
    is_header = first_field == ORDER_COLUMNS[0]
    is_data = ~is_header & ~F.col("blank")
    has_order_id = ~is_header & (first_field != "")

    file_stats = lines.groupBy("file_name").agg(
        F.count("*").alias("line_count"),
        F.min_by(is_header, "line_no").alias("has_header"),
        F.count_if(is_data).alias("data_lines"),
        F.count_if(is_data & (F.col("commas") != len(ORDER_COLUMNS) - 1)).alias(
            "wrong_width"
        ),
        F.count_if(has_order_id).alias("order_lines"),
    )
    new_orders_by_file = (
        lines.filter(has_order_id)
        .groupBy("first_field")
        .agg(F.min("file_name").alias("file_name"))
        .groupBy("file_name")
        .agg(F.count("*").alias("new_orders"))
    )
    new_order_count = F.coalesce("new_orders", F.lit(0))
    return (
        file_stats.join(new_orders_by_file, "file_name", "left")
        .withColumn("repeated_orders", F.col("order_lines") - new_order_count)
        .withColumn("resent", (F.col("order_lines") > 0) & (new_order_count == 0))
        .drop("order_lines", "new_orders")
    )


def reconcile_feed(feed: DataFrame, orders: DataFrame) -> DataFrame:
    """Compare each order's latest feed record with the order history and label it new, same or different."""
    latest = F.max(F.struct("received_at", "message_id", "product_id", "quantity"))
    feed_orders = (
        product_quantities(feed, also=["order_id"])
        .filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count("*").alias("deliveries"),
            latest["product_id"].alias("feed_product_id"),
            latest["quantity"].alias("feed_quantity"),
        )
    )
    # Deduplicate on order_id alone so the join can reuse that shuffle.
    history = orders.dropDuplicates(["order_id"]).withColumn("known", F.lit(True))
    is_match = (F.col("feed_product_id") == F.col("product_id")) & (
        F.col("feed_quantity") == F.col("quantity")
    )
    return feed_orders.join(history, "order_id", "left").select(
        *feed_orders.columns,
        F.col("product_id").alias("history_product_id"),
        F.col("quantity").alias("history_quantity"),
        F.when(F.col("known").isNull(), "new")
        .when(is_match, "same")
        .otherwise("different")
        .alias("status"),
    )
