"""Helpers for inspecting DataFrames and comparing them with DuckDB results on the same tables."""

import io
import math
from collections import Counter
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.sources.tables import SCHEMAS

DUCKDB_TO_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def connect_duckdb(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``tables_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(tables_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def fetch_duckdb_rows(sql: str, tables_dir: str) -> list[tuple]:
    """Run a query in DuckDB and return all rows."""
    with connect_duckdb(tables_dir) as connection:
        return connection.sql(sql).fetchall()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = Counter(row[0] for row in df.select(F.spark_partition_id(), "*").collect())
    return max(sizes.values()) / sizes.total()


def sort_rows(rows) -> list[tuple]:
    """Return rows as sorted tuples, with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect all rows of a DataFrame as sorted tuples."""
    return sort_rows(df.collect())


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            _is_close(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), (actual_row, expected_row)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, tables_dir: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    with connect_duckdb(tables_dir) as connection:
        expected = connection.sql(sql)
        types = [str(column_type).lower() for column_type in expected.types]
        expected_dtypes = [
            (name, DUCKDB_TO_SPARK_TYPES.get(dtype, dtype))
            for name, dtype in zip(expected.columns, types)
        ]
        assert df.dtypes == expected_dtypes, (df.dtypes, expected_dtypes)
        assert_same_rows(df.collect(), expected.fetchall())


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-15)
    return actual == expected
