"""Strict parsing of string fields. Unparseable values become null and never fail the job.

Spark's casts accept formats that are invalid in sales files (``2024-1-5``, ``1.5d``, non-ASCII digits),
so each cast is guarded by a regex.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegralType,
    StringType,
)

# ASCII control characters and space (0x00-0x20).
_PADDING = "".join(map(chr, range(ord(" ") + 1)))

_INTEGER = r"\A[+-]?[0-9]++\z"
_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DIGITS = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)"
_NUMBER = rf"\A{_DIGITS}(?:[eE][+-]?[0-9]++)?\z"
# A decimal cast would expand every digit of 1e-999999999, so only values with short exponents are cast.
# Values with longer exponents either overflow or round to zero.
_DECIMAL = rf"\A{_DIGITS}(?:[eE][+-]?0*[0-9]{{1,4}})?\z"
_ROUNDS_TO_ZERO = (
    rf"\A(?:{_DIGITS}[eE]-0*+[0-9]{{5,}}+|(?=[^1-9]*[eE]){_DIGITS}[eE][+-]?[0-9]++)\z"
)


def trim_padding(text: Column) -> Column:
    """Trim spaces, tabs and other control characters from both ends. Non-breaking spaces are preserved."""
    # Few fields are padded, and checking the first and last bytes costs a tenth as much as trimming.
    is_trimmed = (text >= "!") & (
        F.substring(text.cast("binary"), -1, 1) >= F.lit(b"!")
    )
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(_PADDING)))


def parse(text: Column, data_type: DataType) -> Column:
    """Parse already trimmed text as ``data_type``, returning null if it is empty, malformed or out of range.

    Decimals are rounded half away from zero, and dates must be formatted as yyyy-MM-dd.
    """
    match data_type:
        case StringType():
            return F.nullif(text, F.lit(""))
        case IntegralType():
            return F.when(text.rlike(_INTEGER), text.try_cast(data_type))
        case DecimalType():
            value = F.when(text.rlike(_DECIMAL), text.try_cast(data_type))
            return F.coalesce(
                value, F.when(text.rlike(_ROUNDS_TO_ZERO), F.lit(0).cast(data_type))
            )
        case DoubleType():
            return F.when(text.rlike(_NUMBER), text.try_cast(data_type))
        case DateType():
            return F.when(text.rlike(_DATE), text.try_cast(data_type))
    raise TypeError(f"sales files hold no fields of type {data_type.simpleString()}")
