"""Queries that train models on the order history. Those with a cutoff date train only on earlier orders."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.models import (
    anomalies,
    discounts,
    forecasts,
    loyalty,
    recommendations,
    returns,
    segments,
)
from tillroll.sources.tables import checkout_events, shop_orders

RETURNS_SCORED_FROM = date(2025, 1, 1)
RECOMMENDED_FROM = date(2025, 7, 1)
FORECAST_FROM = date(2025, 10, 1)
FORECAST_UNTIL = date(2025, 12, 31)


def return_risk_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the return probability of each order from 2025 onward, training on earlier orders."""
    return returns.predict_return_risk(shop_orders(spark, sf_dir), RETURNS_SCORED_FROM)


def category_daily_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast daily order counts per category for Q4 2025."""
    return forecasts.forecast_category_orders(
        shop_orders(spark, sf_dir), FORECAST_FROM, FORECAST_UNTIL
    )


def product_demand_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast units sold per product for the first four weeks of October 2025."""
    return forecasts.forecast_product_demand(shop_orders(spark, sf_dir), FORECAST_FROM)


def repeat_purchase_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each customer's probability of a repeat purchase in Q4 2025."""
    return loyalty.predict_repeat_purchases(
        shop_orders(spark, sf_dir), FORECAST_FROM, FORECAST_UNTIL
    )


def customer_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group customers into five segments by purchase frequency, spend and discount."""
    return segments.segment_customers(shop_orders(spark, sf_dir))


def product_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend five products per customer, excluding those they bought before July 2025."""
    return recommendations.recommend(
        shop_orders(spark, sf_dir).filter(F.col("order_date") < RECOMMENDED_FROM)
    )


def order_anomaly_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all live checkouts by anomaly score against historical orders, each with its most anomalous feature."""
    return anomalies.rank_anomalies(
        shop_orders(spark, sf_dir), checkout_events(spark, sf_dir)
    )


def discount_response_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a linear regression of order quantity on discount for each product."""
    return discounts.fit_discount_response(shop_orders(spark, sf_dir))


DISCOUNT_RESPONSE_MODEL_SQL = """
SELECT product_id, count(*) AS order_count, regr_intercept(quantity, discount) AS intercept,
    regr_slope(quantity, discount) AS slope,
    CASE WHEN count(DISTINCT quantity) > 1 THEN regr_r2(quantity, discount) END AS r_squared
FROM (SELECT DISTINCT * FROM shop_orders)
WHERE product_id IS NOT NULL AND discount BETWEEN 0 AND 0.30 AND quantity BETWEEN 1 AND 5
GROUP BY product_id HAVING count(*) >= 30 AND count(DISTINCT discount) > 1
"""
