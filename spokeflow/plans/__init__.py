"""Predefined queries. Each takes `(spark, data_dir)` and computes one result from the input tables.

The `NAME_SQL` constant next to a query is its reference implementation in DuckDB SQL, over views named after
the input tables. It is written for clarity rather than speed, and the tests check the query's result against it.
"""
