"""Predefined queries over a directory of Parquet tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. An accompanying
``*_SQL`` constant holds the equivalent DuckDB query, and the tests compare the two results.
"""
