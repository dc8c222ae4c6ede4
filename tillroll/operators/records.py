"""Parse raw sales lines as full CSV records, handling quoted fields and casting all 17 columns."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
)

from tillroll.functions.fields import with_pushdown_barrier, is_blank, split_quoted
from tillroll.functions.parsing import parse
from tillroll.schema import ORDER_COLUMNS, ORDER_TYPES

SKIPPED = "skipped"
VALID = "valid"
# An order is invalid without these columns; parse failures in other columns only produce nulls.
REQUIRED_COLUMNS = (
    "order_id",
    "product_id",
    "category",
    "quantity",
    "order_date",
    "total_amount",
)

# Candidate types for schema inference, in the order they are tried.
_TYPE_WIDENING_ORDER = (
    IntegerType(),
    LongType(),
    DoubleType(),
    DateType(),
    StringType(),
)


def parse_records(
    lines: DataFrame, types: Mapping[str, DataType] = ORDER_TYPES
) -> DataFrame:
    """Replace ``line`` with the 17 typed columns and a ``damaged`` flag, skipping headers and blank lines.

    A missing, empty or unparseable field becomes null without affecting other fields. A record is flagged as
    ``damaged`` if it does not have exactly 17 fields or if a non-empty field fails to parse.
    """
    parse_failures = [
        F.col(name).isNull() & (F.get("fields", index) != "")
        for index, (name, data_type) in enumerate(types.items())
        if data_type != StringType()
    ]
    is_malformed = reduce(or_, parse_failures, _has_wrong_width())
    passthrough_columns = [name for name in lines.columns if name != "line"]
    return _with_values(_data_lines(lines), types).select(
        *passthrough_columns, *types, is_malformed.alias("damaged")
    )


def validate_records(
    lines: DataFrame,
    required_columns: Sequence[str] = REQUIRED_COLUMNS,
    from_files: bool = True,
) -> DataFrame:
    """Add the 17 typed columns and a validation ``outcome`` without dropping any rows.

    The outcome is ``skipped`` for headers and blank lines read from files, ``valid`` for an order with all
    ``required_columns``, and otherwise the first validation error: ``wrong_width`` or ``bad_<column>``.
    """
    outcome = F.when(_is_skipped() & from_files, SKIPPED).when(
        _has_wrong_width(), "wrong_width"
    )
    for name in required_columns:
        outcome = outcome.when(F.col(name).isNull(), f"bad_{name}")
    return _with_values(_with_fields(lines), ORDER_TYPES).select(
        *lines.columns, *ORDER_COLUMNS, outcome.otherwise(VALID).alias("outcome")
    )


def column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-empty values in each of the 17 columns."""
    return _field_types(_data_lines(lines))


def _field_types(records: DataFrame) -> DataFrame:
    unpivoted = records.select(
        F.posexplode(F.slice("fields", 1, len(ORDER_COLUMNS))).alias("index", "text")
    )
    placeholder_rows = records.sparkSession.range(
        len(ORDER_COLUMNS), numPartitions=1
    ).select(F.col("id").cast("int").alias("index"), F.lit("").alias("text"))
    text = F.col("text")
    date_rank = _TYPE_WIDENING_ORDER.index(DateType())
    string_rank = _TYPE_WIDENING_ORDER.index(StringType())
    # Numbers and dates start with a digit, a sign or a decimal point, all of which sort before the colon.
    type_rank = F.when(text == "", None).when(text >= ":", string_rank)
    for rank, data_type in enumerate(_TYPE_WIDENING_ORDER):
        type_rank = type_rank.when(parse(text, data_type).isNotNull(), rank)

    max_rank = F.max("width")
    # Numeric types widen to a common type; dates mixed with any other type fall back to string.
    common_rank = F.when(
        (max_rank < date_rank) | (F.min("width") == max_rank), max_rank
    ).otherwise(string_rank)
    return (
        unpivoted.unionByName(placeholder_rows)
        .select("index", type_rank.alias("width"))
        .groupBy("index")
        .agg(common_rank.alias("common"), F.count("width").alias("value_count"))
        .select(
            (F.col("index") + 1).alias("position"),
            F.get(F.lit(list(ORDER_COLUMNS)), "index").alias("column_name"),
            F.get(
                F.lit([data_type.simpleString() for data_type in _TYPE_WIDENING_ORDER]),
                "common",
            ).alias("inferred_type"),
            "value_count",
        )
    )


def infer_types(lines: DataFrame) -> dict[str, DataType]:
    """Return the result of :func:`column_types` as the type mapping expected by :func:`parse_records`."""
    return infer_field_types(_data_lines(lines))


def infer_field_types(records: DataFrame) -> dict[str, DataType]:
    """Infer types as :func:`infer_types` does, for records already split into a ``fields`` array."""
    types_by_name = {
        data_type.simpleString(): data_type for data_type in _TYPE_WIDENING_ORDER
    }
    return {
        row.column_name: types_by_name[row.inferred_type]
        for row in sorted(_field_types(records).collect())
    }


def _with_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn(
        "fields", with_pushdown_barrier(split_quoted(F.col("line")))
    )


def _data_lines(lines: DataFrame) -> DataFrame:
    return _with_fields(lines).filter(~_is_skipped())


def _with_values(records: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
    return records.withColumns(
        {
            name: parse(F.get("fields", index), types[name])
            for index, name in enumerate(types)
        }
    )


def _is_skipped() -> Column:
    first_field = F.get("fields", 0)
    return (first_field == ORDER_COLUMNS[0]) | (
        (first_field == "") & is_blank(F.col("line"))
    )


def _has_wrong_width() -> Column:
    return F.size("fields") != len(ORDER_COLUMNS)
