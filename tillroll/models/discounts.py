"""Per-product linear regression of order quantity on discount."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import ratio
from tillroll.operators.keys import filter_not_null, distinct_orders
from tillroll.schema import VALID_RANGES


def fit_discount_response(orders: DataFrame, min_orders: int = 30) -> DataFrame:
    """Fit a least-squares regression of quantity on discount per product, excluding out-of-range values.

    All products are fitted in a single aggregation. The sums are integers, so zero variance in a product's
    discount or quantity is detected exactly.
    """
    in_range = F.col("discount").between(*VALID_RANGES["discount"]) & F.col(
        "quantity"
    ).between(*VALID_RANGES["quantity"])
    points = distinct_orders(
        filter_not_null(orders, "product_id").filter(in_range),
        "product_id",
        "discount",
        "quantity",
    )
    percent = (F.col("discount") * 100).cast("int")
    units = F.col("quantity")
    terms = {
        "x": percent,
        "y": units,
        "xx": percent * percent,
        "xy": percent * units,
        "yy": units * units,
    }
    sums = points.groupBy("product_id").agg(
        F.count("*").alias("order_count"),
        *(
            F.sum(term).cast("decimal(18,0)").alias(name)
            for name, term in terms.items()
        ),
    )

    n = F.col("order_count")
    sum_x = F.col("x")
    sum_y = F.col("y")
    # The variances and covariance are scaled by n^2, which cancels in the ratios below.
    var_x = n * F.col("xx") - sum_x * sum_x
    var_y = n * F.col("yy") - sum_y * sum_y
    cov_xy = n * F.col("xy") - sum_x * sum_y
    slope_per_percent = ratio(cov_xy, var_x)
    return sums.filter((n >= min_orders) & (var_x > 0)).select(
        "product_id",
        "order_count",
        (ratio(sum_y, n) - slope_per_percent * ratio(sum_x, n)).alias("intercept"),
        (slope_per_percent * 100).alias("slope"),
        (slope_per_percent * ratio(cov_xy, var_y)).alias("r_squared"),
    )
