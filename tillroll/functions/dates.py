"""Date and time expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_SECOND = 1_000_000


def month_start(date: Column | str = "order_date") -> Column:
    """Return the first day of the month. Use it as a cheap grouping key and format it after aggregation."""
    return F.trunc(date, "month")


def month_label(date: Column | str = "order_date") -> Column:
    """Format the date as yyyy-MM."""
    return F.date_format(date, "yyyy-MM")


def month_number(date: Column | str) -> Column:
    """Return a month index that increases by one with each calendar month."""
    return F.year(date) * 12 + F.month(date)


def floor_time(timestamp: Column | str, seconds: int) -> Column:
    """Round the timestamp down to a multiple of ``seconds`` since the epoch."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(seconds * _MICROS_PER_SECOND))
    )


def to_utc_wall_time(timestamp: Column | str) -> Column:
    """Convert the timestamp to a ``timestamp_ntz`` in UTC, truncated to the second."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return epoch + F.unix_seconds(timestamp) * F.expr("INTERVAL 1 SECOND")
