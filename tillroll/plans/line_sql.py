"""DuckDB SQL fragments shared by the raw-line and window queries."""

from tillroll.schema import ORDER_TYPES


def trimmed(expr: str) -> str:
    """Build SQL that strips leading and trailing spaces and control characters."""
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def try_cast(expr: str, sql_type: str) -> str:
    """Build SQL that casts a string expression to ``sql_type``, yielding null if it is empty or invalid."""
    if sql_type == "string":
        return f"nullif({expr}, '')"
    patterns = {
        "int": "[+-]?[0-9]+",
        "bigint": "[+-]?[0-9]+",
        "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    }
    pattern = patterns.get(
        sql_type, r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    )
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST({expr} AS {sql_type}) END"


def field(position: int) -> str:
    """Build SQL that extracts and trims a field of ``line`` by 1-based position, ignoring CSV quoting."""
    return trimmed(f"split_part(line, ',', {position})")


def quantity_lines(table: str) -> str:
    """Build SQL that selects the lines with a product and a valid quantity."""
    return f"""
    SELECT * FROM (
        SELECT *, {field(1)} AS order_id, {field(3)} AS product_id, {try_cast(field(7), "int")} AS quantity
        FROM {table})
    WHERE order_id <> 'order_id' AND product_id <> '' AND quantity IS NOT NULL"""


def amount_lines(table: str) -> str:
    """Build SQL that selects the lines with a category and a valid amount."""
    return f"""
    SELECT * FROM (
        SELECT *, {field(4)} AS category, {try_cast(field(9), "date")} AS order_date,
            {try_cast(field(13), "decimal(18,2)")} AS total_amount
        FROM {table} WHERE {field(1)} <> 'order_id')
    WHERE category <> '' AND total_amount IS NOT NULL"""


def line_reason(key_field: int, value_field: int, value_type: str) -> str:
    """Build SQL that validates the key and value fields of ``line``, yielding a reject reason or ``kept``."""
    return f"""CASE
        WHEN {trimmed("line")} = '' THEN 'blank'
        WHEN {field(1)} = 'order_id' THEN 'header'
        WHEN len(string_split(rtrim(line, ','), ',')) < {value_field} THEN 'short'
        WHEN ({try_cast(field(value_field), value_type)}) IS NULL THEN 'malformed'
        WHEN {field(key_field)} = '' THEN 'empty_key'
        ELSE 'kept' END"""


def window_ends(time_column: str, length: int = 30, slide: int = 10) -> str:
    """Build SQL that yields the end of each window containing the timestamp, one row per window."""
    last_start = (
        f"CAST(floor(epoch_us({time_column}) / {slide}000000) AS BIGINT) * {slide}"
    )
    return f"make_timestamp(({last_start} + unnest(generate_series({slide}, {length}, {slide}))) * 1000000)"


def top_five(totals_sql: str) -> str:
    """Build SQL that selects the five largest positive totals per window."""
    return f"""
    SELECT window_end,
        row_number() OVER (PARTITION BY window_end ORDER BY total_quantity DESC, product_id)::INT AS position,
        product_id, total_quantity
    FROM ({totals_sql}) WHERE total_quantity > 0 QUALIFY position <= 5"""


def utc(time_column: str) -> str:
    """Build SQL that converts the column to a UTC timestamp."""
    return f"make_timestamp(epoch_us({time_column}))"


_UNQUOTED = r"""CASE WHEN starts_with(token, '"')
    THEN replace(regexp_replace(token, '^"((?:[^"]|"")*)"?', '\1'), '""', '"') ELSE token END"""

# Splits a line into fields using RFC 4180 quoting rules.
QUOTED_FIELDS = f"""[{trimmed(_UNQUOTED)}
    FOR token IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*[^,]*|[^,]*)', 1)]"""

# Rows of export_lines with their parsed fields, excluding blank lines and headers.
CSV_FIELDS = f"""
    SELECT * FROM (SELECT *, {QUOTED_FIELDS} AS fields FROM export_lines WHERE {trimmed("line")} <> '')
    WHERE fields[1] <> 'order_id'"""

_TYPED_COLUMNS = ", ".join(
    f"{try_cast(f'fields[{position}]', data_type.simpleString())} AS {name}"
    for position, (name, data_type) in enumerate(ORDER_TYPES.items(), start=1)
)

# CSV_FIELDS plus the 17 typed columns.
CSV_RECORDS = f"SELECT *, {_TYPED_COLUMNS} FROM ({CSV_FIELDS})"
