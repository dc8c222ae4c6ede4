"""Read and write sales CSV files with the 17 order columns. Writers never overwrite an existing path."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tillroll.functions.parsing import parse
from tillroll.operators.keys import broadcast_if_small
from tillroll.operators.records import infer_field_types, infer_types, parse_records
from tillroll.schema import ORDER_COLUMNS, ORDER_TYPES, ORDERS
from tillroll.workspace import stored

SALES_VIEW = "sales"

# A multiline CSV file is not splittable and is read by one task, so exported files are limited to about 50 MB.
_RECORDS_PER_FILE = 500_000
_RFC_4180 = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan that would leave most cores idle (e.g. a few compressed files) before costly parsing."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 < parallelism
        else df
    )


def read_sales_lines(
    spark: SparkSession, path: str, key: str | None = None
) -> DataFrame:
    """Read every line of a file, directory or glob into the ``line`` column.

    Archive and queue dumps prefix each line with a key and a tab. ``key`` is the DDL schema of that prefix,
    e.g. ``"line_id bigint"``. Multiple key fields are tab-separated in the file.
    """
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    if key is None:
        return lines
    schema = StructType.fromDDL(key).add("line", "string")
    parts = F.split("line", "\t", len(schema))
    return lines.select(
        *(
            parts[i].cast(field.dataType).alias(field.name)
            for i, field in enumerate(schema)
        )
    )


def write_sales_lines(lines: DataFrame, path: str) -> None:
    """Write the ``line`` column to text files, unchanged."""
    lines.select("line").write.text(path)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line with a unique ``line_id``, its ``file_name`` and ``file_path``, and a 1-based ``line_no``.

    The blocks of a large file are read in parallel. Each task numbers the lines of its own block, and
    cumulative line counts (one row per block) give the offsets that convert those IDs to file line numbers.
    """
    lines = spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))).alias(
            "file_name"
        ),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"),
    )
    lines = stored(lines, "lines")
    cumulative_window = Window.partitionBy("file_path").orderBy("block")
    block_offsets = (
        lines.groupBy("file_path", "block")
        .agg(F.count("*").alias("size"), F.max("line_id").alias("last_id"))
        .withColumn("shift", F.sum("size").over(cumulative_window) - F.col("last_id"))
    )
    return lines.join(block_offsets, ["file_path", "block"]).select(
        "line_id",
        "file_name",
        "file_path",
        (F.col("line_id") + F.col("shift")).alias("line_no"),
        "line",
    )


def read_sales_csv(
    spark: SparkSession, path: str, infer: bool = False, key: str | None = None
) -> DataFrame:
    """Parse raw sales files by position into the 17 typed columns, plus a ``damaged`` flag for malformed records.

    Each line is one record, so an unmatched quote can't corrupt adjacent records and large files are read in
    parallel. With ``infer``, types are inferred in an initial pass over all values instead of taken from the schema.
    """
    lines = repartition_small_scan(read_sales_lines(spark, path, key))
    return parse_records(lines, infer_types(lines) if infer else ORDER_TYPES)


def read_sales_by_header(
    spark: SparkSession,
    path: str,
    infer: bool = False,
    on_count: Callable[[int], None] | None = None,
) -> DataFrame:
    """Read well-formed RFC 4180 files into the 17 typed columns, resolving columns by each file's header.

    Column order may differ between files; a header with a missing column raises ``ValueError``. Strings are not
    trimmed. With ``infer``, the types of columns not declared as strings are inferred from all values.
    ``on_count`` is called with the row count, which saves the caller an extra pass.
    """
    raw_columns = [f"field_{i}" for i in range(len(ORDER_COLUMNS))]
    reader = spark.read.schema(
        ", ".join(f"{column} string" for column in raw_columns)
    ).options(**_RFC_4180)
    records = reader.csv(
        path, header=False, multiLine=True, recursiveFileLookup=True
    ).select(
        F.col("_metadata.file_path").alias("file"),
        F.spark_partition_id().alias("task"),
        F.monotonically_increasing_id().alias("number"),
        # Strip the trailing CR that a CRLF line ending leaves on the last field.
        F.array(
            *raw_columns[:-1], F.regexp_replace(raw_columns[-1], r"\r\z", "")
        ).alias("fields"),
    )
    records = stored(
        records.withColumn("named_at", _column_indexes(F.col("fields"))), "records"
    )
    headers = stored(_file_headers(records), "headers")
    invalid_header_expr = F.when(
        F.array_contains("indexes", -1), F.struct("file", "indexes")
    )
    invalid_header, row_count = headers.agg(
        F.min(invalid_header_expr), F.sum("row_count")
    ).first()
    if invalid_header:
        raise ValueError(
            f"the header of {invalid_header.file} lacks {ORDER_COLUMNS[invalid_header.indexes.index(-1)]}"
        )
    if on_count:
        on_count(row_count or 0)

    # A task reads whole files sequentially, so a row ID range identifies a file without joining on its long path.
    in_file = F.col("number").between(F.col("first") + 1, F.col("last"))
    rows = records.join(
        broadcast_if_small(headers.select("task", "first", "last", "indexes")), "task"
    ).filter(in_file)
    # A caller's filter may be pushed ahead of the range check; it must not see fields mapped by another file's header.
    indexes = F.when(in_file, F.col("indexes"))
    aligned_fields = [
        F.coalesce(F.col("fields")[indexes[i]], F.lit(""))
        for i in range(len(ORDER_COLUMNS))
    ]
    types = (
        infer_field_types(rows.select(F.array(*aligned_fields).alias("fields")))
        if infer
        else ORDER_TYPES
    )
    target_types = [
        declared if declared == StringType() else types[name]
        for name, declared in ORDER_TYPES.items()
    ]
    return rows.select(*map(parse, aligned_fields, target_types)).toDF(*ORDER_COLUMNS)


def _column_indexes(fields: Column) -> Column:
    """Return each column's header index (-1 if missing), or null for rows that lack the first column's name."""
    names = F.transform(fields, lambda name: F.btrim(name, F.lit("\ufeff ")))
    indexes = F.transform(
        F.lit(list(ORDER_COLUMNS)), lambda name: F.array_position(names, name) - 1
    )
    return F.when(
        F.concat_ws(",", fields).contains(ORDER_COLUMNS[0]),
        indexes.cast("array<tinyint>"),
    )


def _file_headers(records: DataFrame) -> DataFrame:
    """Return each file's first and last row IDs, its ``row_count`` and the column ``indexes`` from its header."""
    # Aggregate only numeric values: picking an array per file would force a sort-based aggregation of all records.
    indexes = [
        F.coalesce(F.min_by(F.col("named_at")[i], "number"), F.lit(-1))
        for i in range(len(ORDER_COLUMNS))
    ]
    return records.groupBy("file", "task").agg(
        F.min("number").alias("first"),
        F.max("number").alias("last"),
        (F.count("*") - 1).alias("row_count"),
        F.array(*indexes).cast("array<tinyint>").alias("indexes"),
    )


def register_sales(sales: DataFrame, name: str = SALES_VIEW) -> DataFrame:
    """Register the DataFrame as the temporary view ``name`` and return that view."""
    sales.createOrReplaceTempView(name)
    return sales.sparkSession.table(name)


def write_sales_csv(
    orders: DataFrame, path: str, columns: Sequence[str] = ORDER_COLUMNS
) -> None:
    """Export orders as RFC 4180 files, each with a header. Nulls and empty strings become empty fields."""
    writer = orders.select(*columns).write.options(**_RFC_4180, emptyValue="")
    writer.option("maxRecordsPerFile", _RECORDS_PER_FILE).csv(path)


def read_sales_export(spark: SparkSession, path: str) -> DataFrame:
    """Read files written by :func:`write_sales_csv`, including multiline values.

    Exports are expected to be well-formed, so a malformed record fails the job.
    """
    return (
        spark.read.schema(ORDERS)
        .options(**_RFC_4180, multiLine=True, mode="FAILFAST")
        .csv(path)
    )


def write_totals(totals: DataFrame, path: str) -> None:
    """Write a key column and a total column as headerless ``key<TAB>total`` lines.

    The output is range-partitioned by key, so reading the files in name order yields globally sorted keys.
    """
    key, total = totals.columns
    totals.orderBy(key).select(
        F.concat_ws("\t", key, F.col(total).cast("string"))
    ).write.text(path)


def read_totals(
    spark: SparkSession, path: str, key: str, total: str, total_type: str
) -> DataFrame:
    """Read files written by :func:`write_totals`. Keys may contain tabs, so lines are split on the last tab."""
    raw_total = F.substring_index("value", "\t", -1)
    return spark.read.text(path, lineSep="\n").select(
        F.left("value", F.length("value") - F.length(raw_total) - 1).alias(key),
        raw_total.cast(total_type).alias(total),
    )
