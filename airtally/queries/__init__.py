"""Query entry points. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write output also take a ``destination``, which defaults to a new directory under
``spark.checkpoint.dir``. Each module has a companion ``*_sql`` module with equivalent DuckDB
reference queries, which the tests use to compute expected results.
"""
