"""Parsing and validation of raw sales lines for batch or streaming jobs that need one key and one measure.

Lines are split on every comma, ignoring quotes. Validation is per job: a line with an invalid
amount still counts towards the units sold.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.fields import (
    with_pushdown_barrier,
    get_trimmed_field,
    split_on_commas,
)
from tillroll.functions.parsing import parse
from tillroll.schema import ORDER_COLUMNS, ORDER_TYPES

KEPT = "kept"
MALFORMED = "malformed"
# Validation outcomes in order of precedence; a line's reason is the first that applies.
REASONS = ("blank", "header", "short", MALFORMED, "empty_key", KEPT)


@dataclass(frozen=True)
class LineRule:
    """The key and measure columns that a job extracts from each line."""

    job: str
    key: str
    measure: str


PRODUCT_QUANTITY = LineRule("product_quantity", "product_id", "quantity")
CATEGORY_REVENUE = LineRule("category_revenue", "category", "total_amount")


def classify_lines(
    lines: DataFrame, rule: LineRule, also: Sequence[str] = ()
) -> DataFrame:
    """Add each line's ``reason``, the rule's key and measure, and the order columns in ``also``.

    No rows are dropped. The order columns are null for rejected lines.
    """
    columns = [rule.key, rule.measure, *also]
    is_valid = F.col("reason") == KEPT
    return (
        _with_fields(lines, columns)
        .withColumn("reason", with_pushdown_barrier(_classify_reason(rule)))
        .select(
            *lines.columns,
            "reason",
            *(F.when(is_valid, F.col(name)).alias(name) for name in columns)
        )
    )


def parse_valid_lines(
    lines: DataFrame, rule: LineRule, also: Sequence[str] = ()
) -> DataFrame:
    """Drop blank lines, headers, short lines, malformed numbers and empty keys, and parse the rest."""
    return (
        classify_lines(lines, rule, also)
        .filter(F.col("reason") == KEPT)
        .drop("line", "reason")
    )


def product_quantities(lines: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Parse product_id and quantity from the lines where both are valid."""
    return parse_valid_lines(lines, PRODUCT_QUANTITY, also)


def category_amounts(lines: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Parse category and total_amount from the lines where both are valid."""
    return parse_valid_lines(lines, CATEGORY_REVENUE, also)


def reject_counts(
    lines: DataFrame, rules: Sequence[LineRule] = (PRODUCT_QUANTITY, CATEGORY_REVENUE)
) -> DataFrame:
    """Count lines per job and reason in a single pass, including zero counts."""
    reasons = _with_fields(
        lines, [name for rule in rules for name in (rule.key, rule.measure)]
    ).select(*(_classify_reason(rule).alias(rule.job) for rule in rules))
    counts = [
        F.struct(
            F.lit(rule.job).alias("job"),
            F.lit(reason).alias("reason"),
            F.count_if(F.col(rule.job) == reason).alias("row_count"),
        )
        for rule in rules
        for reason in REASONS
    ]
    return reasons.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def _with_fields(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the ``fields`` array, order_id and the given order columns. Trailing commas are ignored."""
    positions = {name: ORDER_COLUMNS.index(name) for name in ("order_id", *columns)}
    line = F.col("line")
    trimmed_line = F.when(
        line.endswith(","), F.expr("trim(TRAILING ',' FROM line)")
    ).otherwise(line)
    return lines.withColumn(
        "fields", split_on_commas(trimmed_line, max(positions.values()) + 1)
    ).withColumns(
        {
            name: parse(get_trimmed_field(F.col("fields"), position), ORDER_TYPES[name])
            for name, position in positions.items()
        }
    )


def _classify_reason(rule: LineRule) -> Column:
    line = F.col("line")
    return (
        F.when(
            line.isNull() | (F.col("order_id").isNull() & ~line.contains(",")), "blank"
        )
        .when(F.col("order_id") == "order_id", "header")
        .when(F.size("fields") <= ORDER_COLUMNS.index(rule.measure), "short")
        .when(F.col(rule.measure).isNull(), MALFORMED)
        .when(F.col(rule.key).isNull(), "empty_key")
        .otherwise(KEPT)
    )
