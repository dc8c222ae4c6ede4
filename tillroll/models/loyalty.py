"""Repeat-purchase prediction for identifying customers at risk of churn."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.models.logistic import fit_logistic_scorer
from tillroll.operators.keys import filter_not_null, distinct_orders
from tillroll.workspace import stored

_HALF_LIVES = (30, 120, 480)
_YEAR_DAYS = 364


def predict_repeat_purchases(
    orders: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Predict each customer's probability of ordering from ``start_date`` through ``end_date``.

    The result also includes their order count and last order date. The model is trained on two earlier periods of
    the same length: the most recent one, and the one at the same time of year, which captures seasonality. Only
    orders dated before ``start_date`` are read.
    """
    horizon = (end_date - start_date).days + 1
    # Offset of each customer feature snapshot, in days before the start date.
    snapshot_offsets = sorted({0, horizon, -(-horizon // _YEAR_DAYS) * _YEAR_DAYS})
    history = filter_not_null(orders, "customer_id").filter(
        F.col("order_date") < start_date
    )
    age_days = F.datediff(F.lit(start_date), "order_date") - F.col("back")
    prior_order_age = F.when(age_days > 0, age_days)
    features = {
        "orders": F.log(F.count(prior_order_age)),
        "silence": F.log(F.min(prior_order_age) + 30),
        "tenure": F.log(F.max(prior_order_age) + 30),
        **{
            f"pace_{half_life}": F.log1p(
                F.sum(F.pow(F.lit(0.5), prior_order_age / half_life))
            )
            for half_life in _HALF_LIVES
        },
    }
    snapshots = (
        distinct_orders(history, "customer_id", "order_date")
        .withColumn("back", F.explode(F.lit(snapshot_offsets)))
        .groupBy("customer_id", "back")
        .agg(
            F.count(prior_order_age).alias("order_count"),
            F.max("order_date").alias("last_order_date"),
            F.bool_or(age_days.between(1 - horizon, 0)).alias("label"),
            *(value.alias(name) for name, value in features.items()),
        )
        .filter(F.col("order_count") > 0)
        .withColumns(
            {
                "in_season": (F.col("back") % _YEAR_DAYS == 0).cast("int"),
                "weight": F.lit(1),
            }
        )
    )
    snapshots = stored(snapshots, "customer-habits")
    scorer = fit_logistic_scorer(
        snapshots.filter(F.col("back") > 0), [*features, "in_season"]
    )
    scored = scorer(snapshots.filter(F.col("back") == 0))
    return scored.select(
        "customer_id",
        "order_count",
        "last_order_date",
        F.col("chance").alias("repeat_chance"),
    )
