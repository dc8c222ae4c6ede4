"""Predefined queries over the shop's tables.

Each query takes a SparkSession and ``sf_dir``, the directory containing the Parquet tables, and returns a
DataFrame. Queries that write output use a new directory under ``spark.checkpoint.dir``, which exists for the
lifetime of the application; the underlying jobs accept paths for persistent tables.

Where a query can be expressed in SQL, the adjacent ``<QUERY>_SQL`` constant is a DuckDB reference
implementation, written for clarity rather than performance. The tests compare each query with its reference SQL.
"""
