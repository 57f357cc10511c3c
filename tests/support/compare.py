"""Helpers for comparing results regardless of row order."""

import math
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

from peerlake.sources.inputs import INPUT_SCHEMAS, input_path


def run_sql(statement: str, data_dir: object) -> list[dict]:
    """Run a DuckDB statement against the input tables in `data_dir` and return its rows."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{input_path(data_dir, name)}'")
        result = connection.sql(statement)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def as_dicts(rows: DataFrame | Iterable[dict]) -> list[dict]:
    return (
        [row.asDict() for row in rows.collect()]
        if isinstance(rows, DataFrame)
        else list(rows)
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several as tuples, sorted with nulls first."""
    sorted_rows = sorted(
        (tuple(row) for row in df.select(*columns).collect()), key=_nulls_first
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def assert_same_rows(
    actual: DataFrame | Iterable[dict],
    expected: DataFrame | Iterable[dict],
    ignore: Sequence[str] = (),
) -> None:
    """Assert that rows match in any order: doubles within a tolerance, other values exactly."""
    actual = _sort_rows(as_dicts(actual), ignore)
    expected = _sort_rows(as_dicts(expected), ignore)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        close_values = {
            name: actual_row[name]
            for name in expected_row
            if _is_close(actual_row.get(name), expected_row[name])
        }
        assert actual_row == expected_row | close_values
    assert len(actual) == len(expected)


def _is_close(left: object, right: object) -> bool:
    both_doubles = isinstance(left, float) and isinstance(right, float)
    return both_doubles and math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)


def _sort_rows(rows: list[dict], ignore: Sequence[str]) -> list[dict]:
    projected = [
        {name: row[name] for name in sorted(row) if name not in ignore} for row in rows
    ]
    return sorted(
        projected, key=lambda row: _nulls_first(map(_mask_double, row.values()))
    )


def _mask_double(value: object) -> object:
    return None if isinstance(value, float) else value


def _nulls_first(row: Iterable) -> list[tuple]:
    return [(value is not None, value) for value in row]
