"""Builders for small test corpora. All text is synthetic."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PAGES_SCHEMA = "page_id long, url string, html string"
FUNCTION_WORDS = {
    "en": "the of and to a in is that".split(),
    "de": "der die und den von zu das mit".split(),
}
# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = "bitmap bucket count document group key layout line measures move plan position reference start".split()


def make_df(spark: SparkSession, rows: list[tuple], schema_ddl: str) -> DataFrame:
    """Build a JVM-backed DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame from (id, text) tuples, optionally followed by language and source."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return make_df(spark, full_rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns for the internal names, a dotted name and ``names``, each with its own name as the value."""
    return df.withColumns(
        {name: F.lit(name) for name in (*INTERNAL_COLUMN_NAMES, "odd.name", *names)}
    )


def has_clashing_columns(row, *names: str) -> bool:
    """Return whether the row preserves the values added by ``with_conflicting_columns``."""
    return all(
        row[name] == name for name in (*INTERNAL_COLUMN_NAMES, "odd.name", *names)
    )


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate sentences totalling ``n_words`` words, about 30% of which are function words."""
    rng = random.Random(seed)
    syllables = "ba co den el fi gor han is ju ka lem mo nu or pa ri sel tu".split()
    words = [
        (
            rng.choice(FUNCTION_WORDS[lang])
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=3))
        )
        for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    )


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def run_sql(sql: str, directory: Path, table_name: str) -> pa.Table:
    """Run a DuckDB query against a single Parquet table in ``directory``."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{directory}/{table_name}.parquet'"
        )
        return pa.table(connection.sql(sql))
