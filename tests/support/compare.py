"""Helpers for comparing Spark results with reference SQL and with each other."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over a Parquet directory and return its columns (with Spark type names) and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        result = connection.execute(sql)
        columns = [
            (name, _SPARK_TYPES.get(str(dtype), str(dtype).lower()))
            for name, dtype, *_ in result.description
        ]
        return columns, result.fetchall()


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def non_floats_first(row: tuple) -> tuple[str, str]:
        return repr([value for value in row if not isinstance(value, float)]), repr(row)

    return sorted(map(tuple, rows), key=non_floats_first)


def _close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows are equal, ignoring order and allowing for floating-point rounding."""
    left, right = (
        _sort_rows(rows.collect() if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    for left_row, right_row in zip(left, right, strict=False):
        assert len(left_row) == len(right_row) and all(
            map(_close, left_row, right_row)
        ), f"got {left_row}, expected {right_row}"
    assert len(left) == len(right), f"got {len(left)} rows, expected {len(right)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as the SQL query result."""
    columns, rows = run_sql(sql, data_dir)
    assert actual.dtypes == columns, f"got {actual.dtypes}, expected {columns}"
    assert_same_rows(actual, rows)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
