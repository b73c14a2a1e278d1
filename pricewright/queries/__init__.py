"""Predefined queries over a directory of catalog tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Any output files are written under the session's shared
scratch directory. Each ``*_SQL`` constant holds the equivalent DuckDB query; the tests compare the two results.
"""
