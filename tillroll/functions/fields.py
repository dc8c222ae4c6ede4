"""Expressions for splitting sales CSV lines into fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.parsing import trim_padding

# Possessive quantifiers avoid backtracking and stack overflows on very long fields.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_COMMA_AND_FIELD = rf',((?:"{_QUOTED_TEXT})?+[^,]*+)'


def split_on_commas(line: Column, num_fields: int) -> Column:
    """Split on commas, even inside quotes. The remainder after the first ``num_fields`` fields is left unsplit."""
    return F.split(line, ",", num_fields + 1)


def get_trimmed_field(fields: Column, index: int) -> Column:
    """Return a trimmed field from the output of :func:`split_on_commas`, or null if ``index`` is out of range."""
    return trim_padding(F.get(fields, index))


def split_quoted(line: Column) -> Column:
    """Split an RFC 4180 line into unquoted, trimmed fields. An unclosed quote extends to the end of the line."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_COMMA_AND_FIELD)
    )
    return F.transform(
        F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ",")),
        _unquote,
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.regexp_replace(field, rf'\A"({_QUOTED_TEXT})"?', "$1"),
        F.lit('""'),
        F.lit('"'),
    )
    return trim_padding(F.when(field.startswith('"'), unquoted).otherwise(field))


def is_blank(line: Column) -> Column:
    """Return whether the line is empty or contains only spaces and control characters."""
    return ~line.rlike(r"[^\x00-\x20]")


def with_pushdown_barrier(column: Column) -> Column:
    """Wrap ``column`` in a generator expression to block predicate pushdown.

    Catalyst pushes a filter below a projection by inlining the projected expression into every predicate,
    which would split each line many times. Filters on a generator's output are not pushed down.
    """
    return F.explode(F.array(column))
