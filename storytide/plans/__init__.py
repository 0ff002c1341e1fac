"""Predefined queries. Each takes a SparkSession and the folder containing the input tables.

Queries that can be expressed in SQL have a DuckDB statement of the same name in their package.
"""
