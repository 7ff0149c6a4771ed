"""Predefined queries with the signature ``query(spark, data_dir) -> DataFrame``.

Each query runs an operator or job on the tables in a data folder, using the settings in
:mod:`stowline.plans.site`. Jobs write to a new folder under ``spark.checkpoint.dir``.
The ``*_sql`` modules contain equivalent DuckDB queries that the tests use as a reference.
"""
