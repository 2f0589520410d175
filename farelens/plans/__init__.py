"""Predefined queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries that write data take an `out` directory, which defaults to scratch space. The `*_sql` modules
contain equivalent DuckDB SQL, which the tests use as a reference implementation.
"""
