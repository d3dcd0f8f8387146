"""Predefined analyses of the retail tables, each a function of ``(spark, data_dir)``.

A plan runs a few operators with preset inputs and thresholds and returns a flat table, with itemsets
formatted as strings. Plans that also write data take an ``output`` directory, which defaults to a
scratch directory. Each companion ``*_sql`` module contains the equivalent DuckDB queries.
"""
