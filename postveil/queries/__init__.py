"""Predefined queries that run the library on a folder of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a flat table. Queries that publish output write to
a new folder under ``spark.checkpoint.dir`` and return the data read back from it. The ``*_sql``
modules contain equivalent DuckDB queries, and the tests compare the results of the two.
"""
