"""Complete jobs composed of sources and operators.

A job that takes ``(spark, data_dir)`` reads the Parquet tables in that directory. Jobs that write
output also take an optional ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each ``*_sql`` module holds the DuckDB reference queries for the
corresponding job module.
"""
