"""Runnable jobs: one function per named query, each ``(spark, data_dir) -> DataFrame``.

``data_dir`` holds the input tables as ``<name>.parquet``.  Where a query's result can
be stated in SQL, the SQL sits beside the job as a ``*_SQL`` constant; it runs on
DuckDB over the same tables and serves as an independent check of the Spark plan.
"""
