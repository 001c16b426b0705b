"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries that can be expressed in plain SQL are followed by a DuckDB reference statement with a
matching name. The tests assert that both return the same rows.
"""
