"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries that write output use a new directory under ``spark.checkpoint.dir``.
The ``*_sql`` modules contain equivalent DuckDB SQL, which the tests use as a reference.
"""
