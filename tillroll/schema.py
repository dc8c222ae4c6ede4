"""Schemas of the shop's tables and the documented value domains of their columns."""

from datetime import date
from decimal import Decimal

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Column types of an order, listed by field position in a sales file.
ORDER_TYPES: dict[str, DataType] = {
    "order_id": StringType(),
    "customer_id": StringType(),
    "product_id": StringType(),
    "category": StringType(),
    "price": DecimalType(12, 2),
    "discount": DecimalType(4, 2),
    "quantity": IntegerType(),
    "payment_method": StringType(),
    "order_date": DateType(),
    "delivery_time_days": IntegerType(),
    "region": StringType(),
    "returned": StringType(),
    "total_amount": DecimalType(18, 2),
    "shipping_cost": DecimalType(12, 2),
    "profit_margin": DecimalType(18, 2),
    "customer_age": IntegerType(),
    "customer_gender": StringType(),
}
ORDER_COLUMNS = tuple(ORDER_TYPES)

# Data type for sums of monetary amounts.
MONEY = DecimalType(28, 2)


def build_schema(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_CHECKOUT_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "category",
    "price",
    "quantity",
    "region",
    "total_amount",
)

ORDERS = build_schema(**ORDER_TYPES)
EXPORT_LINES = build_schema(
    line_id=LongType(), file_name=StringType(), line_no=LongType(), line=StringType()
)
FEED_LINES = build_schema(
    message_id=LongType(), received_at=TimestampType(), line=StringType()
)
CHECKOUT_EVENTS = build_schema(
    event_id=LongType(),
    received_at=TimestampType(),
    event_time=TimestampType(),
    **{name: ORDER_TYPES[name] for name in _CHECKOUT_COLUMNS},
)
ORDER_REVISIONS = build_schema(
    revision_id=LongType(),
    revised_at=TimestampType(),
    cancelled=BooleanType(),
    **ORDER_TYPES,
)

# Documented value domains of the order columns. Ranges are inclusive.
PRICE_RANGE_BY_CATEGORY = {
    "Electronics": (50, 1500),
    "Fashion": (5, 250),
    "Home": (10, 500),
    "Beauty": (3, 120),
    "Grocery": (1, 80),
    "Sports": (8, 400),
    "Toys": (4, 150),
}
ID_PREFIXES = {"order_id": "O", "customer_id": "C", "product_id": "P"}
ALLOWED_VALUES = {
    "category": tuple(PRICE_RANGE_BY_CATEGORY),
    "payment_method": ("Credit Card", "Debit Card", "PayPal", "UPI", "COD"),
    "region": ("North", "South", "East", "West"),
    "returned": ("Yes", "No"),
    "customer_gender": ("Male", "Female", "Other"),
}
VALID_RANGES = {
    "price": (1, 1500),
    "discount": (Decimal("0.00"), Decimal("0.30")),
    "quantity": (1, 5),
    "order_date": (date(2023, 1, 1), date(2025, 12, 31)),
    "delivery_time_days": (1, 10),
    "shipping_cost": (2, 12),
    "customer_age": (18, 70),
}
