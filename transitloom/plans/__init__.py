"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

The `.sql` files next to the queries are DuckDB reference implementations used by the tests.
"""
