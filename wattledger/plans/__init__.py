"""Batch jobs and reports, with one package per subject area.

In each package, the core modules operate on DataFrames and a caller-supplied warehouse.
``queries`` wraps them as ``(spark, data_dir)`` functions over a directory of stored feeds; queries
that write use a new warehouse under ``spark.checkpoint.dir``. ``expected_sql`` defines equivalent
DuckDB reference queries, which the tests use to verify the results.
"""
