"""Compare Spark results with DuckDB over the same Parquet tables."""

import json
import math
from collections.abc import Iterable
from datetime import datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "api_pages",
    "bronze_files",
    "bronze_records",
    "listing_snapshots",
    "silver_listings",
)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET enable_progress_bar = false")
    for table in TABLES:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection


def _normalize_value(value: object, as_json: bool) -> object:
    if as_json:
        return json.dumps(json.loads(value), sort_keys=True)
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _rows(table: pa.Table, json_columns: Iterable[str]) -> list[tuple]:
    columns = [
        [
            _normalize_value(value, name in json_columns)
            for value in table[name].to_pylist()
        ]
        for name in table.column_names
    ]
    return sorted(zip(*columns), key=_sort_key)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_matches_sql(
    result: DataFrame | pa.Table,
    sql: str,
    data_dir: str,
    json_columns: Iterable[str] = (),
) -> None:
    """Assert that ``result`` has the same columns and rows as the SQL query, ignoring row order.

    ``json_columns`` are compared as parsed JSON, ignoring whitespace and escaping differences.
    """
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    expected = connect(data_dir).sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    actual_rows = _rows(actual, json_columns)
    expected_rows = _rows(expected, json_columns)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_sort_key)
