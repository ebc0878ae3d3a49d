"""Predefined queries over a data directory. Each takes a SparkSession and that directory, and returns a DataFrame.

Queries that run a job write to new tables in the shared scratch directory and return the output; the data directory is
never modified. A `<QUERY>_SQL` constant next to a query holds the equivalent DuckDB SQL, used as a reference in tests.
"""
