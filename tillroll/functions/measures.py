"""Measures shared across reports. Monetary amounts are summed as decimals, so totals are exact."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schema import MONEY

# 2**14 registers: a standard error of 0.8%, and near-exact counts up to about a thousand values.
_SKETCH_BITS = 14


def is_returned() -> Column:
    """Check whether the order was returned. Only the exact value ``Yes`` matches."""
    return F.col("returned") == "Yes"


def net_amount() -> Column:
    """Compute the expected order amount after discount and before shipping, without rounding."""
    return F.col("price") * F.col("quantity") * (1 - F.col("discount"))


def sum_money(amount: Column | str = "total_amount") -> Column:
    """Sum amounts exactly to the cent, treating nulls as zero."""
    return F.coalesce(F.sum(amount).cast(MONEY), F.lit(0).cast(MONEY))


def sum_units(quantity: Column | str = "quantity") -> Column:
    """Sum quantities as a 64-bit integer, treating nulls as zero."""
    return F.coalesce(F.sum(quantity), F.lit(0))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null for a zero denominator. Decimal division would keep only six places."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percent_half_even(count: Column, total: Column) -> Column:
    """Compute ``100 * count / total`` for two counts, rounded half to even to one decimal place."""
    scaled = count * 1000
    tenths = F.call_function("div", scaled, total)
    twice_remainder = 2 * (scaled % total)
    should_round_up = (twice_remainder > total) | (
        (twice_remainder == total) & (tenths % 2 == 1)
    )
    return ((tenths + should_round_up.cast("int")) / 10).cast("decimal(4,1)")


def distinct_sketch(column: str) -> Column:
    """Build a mergeable HyperLogLog sketch of the column's non-null values, a few kilobytes at most.

    Values are hashed first because the sketch would otherwise ignore empty strings, which must be counted.
    """
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), _SKETCH_BITS
    )
