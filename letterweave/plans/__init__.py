"""Predefined jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Each job module has a companion module ending in ``_sql`` with the equivalent plain SQL queries,
which the tests run in DuckDB.
"""
