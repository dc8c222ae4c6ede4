"""Helpers for comparing query results with reference SQL run on the same tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "shop_orders",
    "export_lines",
    "feed_lines",
    "checkout_events",
    "order_revisions",
)


def run_sql(sql: str, directory: str | Path) -> pa.Table:
    """Run a DuckDB query against the shop tables in ``directory``."""
    # By default, DuckDB uses most of the machine's memory and spills to the working directory.
    with duckdb.connect(
        config={"memory_limit": "8GB", "temp_directory": ""}
    ) as connection:
        for name in TABLES:
            path = Path(directory, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(sql))


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan. After a collect, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and comparing floats with a tolerance."""
    actual_table = _plain(actual)
    expected_table = _plain(expected)
    assert actual_table.schema == expected_table.schema
    assert actual_table.num_rows == expected_table.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual_table), _sorted_rows(expected_table)
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), (actual_row, expected_row)


def _plain(table: pa.Table) -> pa.Table:
    """Normalize schema details irrelevant to the comparison: nullability, time zones and list element names."""

    def normalize_type(data_type: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(data_type):
            return pa.timestamp("us")
        return (
            pa.list_(data_type.value_type) if pa.types.is_list(data_type) else data_type
        )

    return table.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in table.schema])
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows,
        key=lambda row: [repr(value) for value in row if not isinstance(value, float)],
    )


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-10)
    return found == wanted
