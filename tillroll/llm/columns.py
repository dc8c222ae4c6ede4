"""Column expressions and join helpers shared by the corpus operators."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Exactly the characters that \s matches in Java regular expressions.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null yields an empty array."""
    return F.array_remove(F.split(null_to_empty(text), r"\s"), "")


def word_count(text: Column | str) -> Column:
    """Return the number of words, or 0 for null."""
    return F.size(split_words(text)).cast("long")


def split_lines(text: Column | str) -> Column:
    """Split text on line feeds. Null yields a single empty line."""
    return F.split(null_to_empty(text), "\n")


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise recompute it per array element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def array_sum(numbers: Column, data_type: str = "long") -> Column:
    """Sum the elements of an array."""
    return F.aggregate(numbers, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def range_index(value: Column, bounds: Sequence[float], data_type: str) -> Column:
    """Count the ascending ``bounds`` less than or equal to ``value`` using binary search. Null yields 0."""
    bounds_array = F.from_json(F.lit(json.dumps(list(bounds))), f"array<{data_type}>")
    strides = F.lit([2**power for power in range(len(bounds).bit_length(), -1, -1)])
    return F.aggregate(
        strides,
        F.lit(0),
        lambda pos, stride: F.when(
            F.get(bounds_array, pos + stride - 1) <= value, pos + stride
        ).otherwise(pos),
    )


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate.lower() in existing_names:
        candidate = f"_{candidate}"
    return candidate


def pack_into_struct(df: DataFrame, name: str) -> DataFrame:
    """Pack all columns into one struct, so that a join adds only one column to the other side."""
    return df.select(F.struct("*").alias(name))
