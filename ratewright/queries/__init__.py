"""Predefined queries. Each takes a SparkSession and a landing directory and returns a DataFrame.

A query that wraps a job runs it against a new store in the shared directory and returns the stored
output. Each module has a companion ``_sql`` module with an independent DuckDB SQL implementation,
which the tests use as a reference.
"""
