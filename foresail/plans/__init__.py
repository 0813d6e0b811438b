"""Predefined queries over a directory of the service's Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that save tables or models write them
to a new directory under the session's ``spark.checkpoint.dir``. Where a query can be expressed in plain SQL, the
matching ``*_sql`` module holds the DuckDB equivalent, and the tests compare the two results.
"""
