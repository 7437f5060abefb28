"""Predefined queries: each takes a SparkSession and an input directory, and returns a DataFrame.

Queries that write output use a new directory under ``spark.checkpoint.dir``, so running them does
not affect production data. Each module has a matching ``*_sql`` module with equivalent DuckDB SQL,
which the tests use as a reference implementation.
"""
