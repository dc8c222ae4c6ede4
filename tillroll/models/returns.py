"""Predict the probability that an order is returned."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import is_returned
from tillroll.models.logistic import Scorer, fit_logistic_scorer
from tillroll.operators.keys import filter_not_null, distinct_orders
from tillroll.schema import ALLOWED_VALUES, VALID_RANGES
from tillroll.workspace import checkpointed, stored

_CATEGORICAL_FEATURES = ("category", "payment_method", "region")
_NUMERIC_FEATURES = ("discount", "delivery_time_days")
# Prior strength: at this many expected returns, a product's return history has the same weight as the regression.
_PRIOR_RETURNS = 3.0


@dataclass(frozen=True)
class ReturnModel:
    """Logistic regression on order features, with an odds multiplier (``factor``) per product seen in training."""

    regression: Scorer
    product_factors: DataFrame

    def score(self, orders: DataFrame) -> DataFrame:
        """Return one row per order with ``order_id`` and ``return_chance``. The ``returned`` label is not read."""
        scored = distinct_orders(
            self.regression(_clip_and_impute(orders)), "product_id", "chance"
        )
        scaled_prob = F.col("chance") * F.coalesce("factor", F.lit(1.0))
        return scored.join(self.product_factors, "product_id", "left").select(
            "order_id",
            (scaled_prob / (scaled_prob + 1 - F.col("chance"))).alias("return_chance"),
        )


def fit_return_model(orders: DataFrame) -> ReturnModel:
    """Fit the return model on orders whose ``returned`` label is Yes or No."""
    labelled = orders.filter(F.col("returned").isin(*ALLOWED_VALUES["returned"]))
    examples = distinct_orders(
        labelled, "product_id", "returned", *_CATEGORICAL_FEATURES, *_NUMERIC_FEATURES
    )
    examples = stored(_clip_and_impute(examples.drop("order_id")), "return-examples")
    # Aggregate identical examples into one weighted row, so the cost per iteration doesn't grow with the history.
    weighted = examples.groupBy(
        is_returned().alias("label"), *_CATEGORICAL_FEATURES, *_NUMERIC_FEATURES
    ).agg(F.count("*").alias("weight"))
    regression = fit_logistic_scorer(
        checkpointed(weighted), _NUMERIC_FEATURES, _CATEGORICAL_FEATURES
    )

    factor = (F.count_if(is_returned()) + _PRIOR_RETURNS) / (
        F.sum("chance") + _PRIOR_RETURNS
    )
    factors = (
        regression(filter_not_null(examples, "product_id"))
        .groupBy("product_id")
        .agg(factor.alias("factor"))
    )
    return ReturnModel(regression, stored(factors, "return-factors"))


def predict_return_risk(orders: DataFrame, cutoff: date) -> DataFrame:
    """Train on orders dated before ``cutoff`` and score those dated on or after it."""
    model = fit_return_model(orders.filter(F.col("order_date") < cutoff))
    return model.score(orders.filter(F.col("order_date") >= cutoff))


def _clip_and_impute(orders: DataFrame) -> DataFrame:
    """Clip numeric features to their valid ranges and impute nulls with the range midpoint."""

    def clean_feature(name: str) -> Column:
        low, high = map(float, VALID_RANGES[name])
        value = F.coalesce(F.col(name).cast("double"), F.lit((low + high) / 2))
        return F.least(F.greatest(value, F.lit(low)), F.lit(high))

    return orders.withColumns({name: clean_feature(name) for name in _NUMERIC_FEATURES})
