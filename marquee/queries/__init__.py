"""Predefined queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries that run a job write its tables to a new directory under ``spark.checkpoint.dir``. The ``sql`` directory holds
DuckDB SQL reference implementations for most queries, which the tests compare against.
"""
