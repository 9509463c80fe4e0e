"""Built-in jobs that run on a directory of Parquet tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables use a new
directory under ``spark.checkpoint.dir``. The ``*_SQL`` constant next to a job is the equivalent
DuckDB query, which the tests use as the reference for its output.
"""
