"""Predefined queries over the retail tables, using the project's default settings.

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that also write tables
or reports put them in a new directory under ``spark.checkpoint.dir``. Each module has a companion ``_sql``
module with the equivalent DuckDB SQL, which the tests use as a reference.
"""
