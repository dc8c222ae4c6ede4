"""Readers and writers for sales files, Parquet tables, streams, materialized views and synthetic data."""
