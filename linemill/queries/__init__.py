"""Predefined queries over a directory containing the tables declared in ``linemill.sources.tables``.

Each query takes ``(spark, tables)`` and returns a DataFrame. Queries that write output use the shared scratch
directory and return the data read back from it. Where a result can be expressed in SQL, a constant next to the
query holds the equivalent DuckDB SQL, which the tests use as a reference.
"""
