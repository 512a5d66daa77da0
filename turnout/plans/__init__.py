"""Batch jobs and queries, organized by domain.

Functions that take DataFrames implement the transformations. Functions that take
``(spark, data_dir)`` apply them to the tables in a data directory. The ``sql`` directories contain
equivalent DuckDB queries.
"""
