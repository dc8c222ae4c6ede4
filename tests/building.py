"""Builders for small inline test tables. All data is synthetic."""

from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.schema import ORDER_COLUMNS, ORDERS

HEADER = ",".join(ORDER_COLUMNS)
START = datetime(2026, 1, 1, tzinfo=UTC)

_DEFAULT_ORDER = {
    "order_id": "O1",
    "customer_id": "C1",
    "product_id": "P1",
    "category": "Home",
    "price": Decimal("10.00"),
    "discount": Decimal("0.00"),
    "quantity": 1,
    "payment_method": "UPI",
    "order_date": date(2024, 1, 5),
    "delivery_time_days": 3,
    "region": "North",
    "returned": "No",
    "total_amount": Decimal("10.00"),
    "shipping_cost": Decimal("2.00"),
    "profit_margin": Decimal("1.00"),
    "customer_age": 30,
    "customer_gender": "Other",
}


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after the start of 2026 (UTC)."""
    return START + timedelta(seconds=seconds)


def order(**overrides) -> dict:
    """Build an order from valid defaults and the given field overrides."""
    return _DEFAULT_ORDER | overrides


def make_revision(
    revision_id: int, offset_seconds: float, cancelled: bool = False, **overrides
) -> dict:
    """Build a full order revision from valid defaults and the given field overrides."""
    return order(
        revision_id=revision_id,
        revised_at=at(offset_seconds),
        cancelled=cancelled,
        **overrides,
    )


def line(**overrides) -> str:
    """Build a sales CSV line from valid defaults, inserting overrides without quoting or escaping."""
    return ",".join(str(value) for value in order(**overrides).values())


def make_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    """Build an Arrow table from dictionaries, ignoring keys that are not in the schema."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType
) -> DataFrame:
    """Build a DataFrame from dictionaries."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def table(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    return make_df(spark, (dict(zip(schema.names, row)) for row in rows), schema)


def orders(spark: SparkSession, overrides: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame with one order per set of overrides. Order ids are sequential unless overridden."""
    return make_df(
        spark,
        (
            order(order_id=f"O{index:06}") | fields
            for index, fields in enumerate(overrides)
        ),
        ORDERS,
    )


def make_lines_df(spark: SparkSession, texts: Iterable[str]) -> DataFrame:
    """Build a DataFrame with a single ``line`` column."""
    return table(spark, "line string", ((text,) for text in texts))


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, converting timestamps to seconds since the start of 2026."""

    def normalize(value):
        return (value - START).total_seconds() if isinstance(value, datetime) else value

    rows = (tuple(map(normalize, row.values())) for row in df.toArrow().to_pylist())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
