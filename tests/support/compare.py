"""Helpers for order-insensitive row comparison and running reference SQL on Parquet tables."""

from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from ledgerloom import plain_sql

# Disable spilling so that a query with a bad plan fails instead of filling the disk.
_NO_SPILL_CONFIG = {"memory_limit": "4GB", "temp_directory": ""}


def sort_rows(rows: DataFrame | Iterable[Sequence[object]]) -> list[tuple]:
    collected_rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(
        map(tuple, collected_rows), key=lambda row: [(v is not None, v) for v in row]
    )


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence[object]],
    expected: DataFrame | Iterable[Sequence[object]],
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order.

    Decimals must match exactly; doubles use a relative tolerance of 1e-12.
    """
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        approx_row = [
            pytest.approx(v, rel=1e-12) if isinstance(v, float) else v
            for v in expected_row
        ]
        assert (
            list(actual_row) == approx_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def run_sql(data_dir: str | Path, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the directory's Parquet tables and return its column names and rows."""
    with duckdb.connect(config=_NO_SPILL_CONFIG) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        cursor = connection.execute(sql)
        return [column[0] for column in cursor.description], cursor.fetchall()


def get_reference_rows(
    data_dir: str | Path, name: str, columns: str = "*"
) -> list[tuple]:
    return run_sql(
        data_dir, f"SELECT {columns} FROM ({plain_sql.load_statement(name)})"
    )[1]


def assert_matches_sql(result: DataFrame, data_dir: str | Path, sql: str) -> None:
    columns, expected = run_sql(data_dir, sql)
    assert expected, "the comparison would prove nothing without rows"
    assert result.columns == columns, f"got {result.columns}, expected {columns}"
    assert_same_rows(result, expected)
