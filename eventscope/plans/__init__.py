"""Batch jobs and queries. Every query is a function ``(spark, tables_dir) -> DataFrame`` reading the
input tables under ``tables_dir``; the reusable logic takes DataFrames and parameters."""
