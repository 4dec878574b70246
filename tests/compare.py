"""Helpers for comparing query results as multisets of rows."""

from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import datetime
from io import StringIO
from math import isclose, isnan

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from shelflake.schemas import INPUT_SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def collect_rows(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Collect a result as tuples, converting timestamps to naive UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return [tuple(map(_normalize_value, row)) for row in result]


def collect_sorted_values(df: DataFrame, column: str) -> list:
    """Collect the values of one column in sorted order."""
    return sorted(value for (value,) in collect_rows(df.select(column)))


def assert_rows_subset(actual, allowed) -> None:
    """Assert that no row occurs more often in ``actual`` than in ``allowed``."""
    assert not Counter(map(repr, collect_rows(actual))) - Counter(
        map(repr, collect_rows(allowed))
    )


def assert_same_rows(actual, expected, ordered: bool = False) -> None:
    """Assert that both results have the same rows, counting duplicates, within float tolerance."""
    actual = collect_rows(actual)
    expected = collect_rows(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as DuckDB's result for ``sql``."""
    actual = df.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert_same_rows(actual, expected)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return (value - value.utcoffset()).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [(isnan(v), 0 if isnan(v) else v) for v in row if isinstance(v, float)]
    return non_floats, [value is None for value in row], floats


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (isnan(a) and isnan(b))
    return a == b
