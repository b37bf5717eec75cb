"""Compare actual and expected rows, ignoring row order and allowing a floating-point tolerance."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from skytally.catalog import defining_sql
from skytally.schema import TABLE_SCHEMAS


def sql_result(query_name: str, data_dir: str) -> pa.Table:
    """Run a query's reference SQL in DuckDB and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table)
        return connection.sql(defining_sql(query_name)).to_arrow_table()


def sql_rows(query_name: str, data_dir: str) -> list[dict]:
    """Return the output of `sql_result` as a list of row dictionaries."""
    return sql_result(query_name, data_dir).to_pylist()


def _flatten(value) -> list:
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return ["[", *(leaf for item in value for leaf in _flatten(item)), "]"]
    return [value]


def _sort_key(leaves: list) -> tuple:
    exact_values = [repr(leaf) for leaf in leaves if not isinstance(leaf, float)]
    return exact_values, [
        f"{leaf + 0.0:.6e}" for leaf in leaves if isinstance(leaf, float)
    ]


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two DataFrames or row lists match, ignoring order but counting duplicates."""
    actual_rows, expected_rows = (
        sorted(
            map(_flatten, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        is_match = len(left) == len(right) and all(
            _values_match(*pair, tolerance) for pair in zip(left, right)
        )
        assert (
            is_match
        ), f"got {left}, expected {right} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that `df` has the same columns, types and rows as the query's reference SQL result."""
    expected = sql_result(query_name, data_dir)
    assert df.schema.simpleString() == from_arrow_schema(expected.schema).simpleString()
    assert_same_rows(df, expected.to_pylist(), tolerance=1e-7)
