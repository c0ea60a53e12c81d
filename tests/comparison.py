"""Helpers for comparing a DataFrame with a DuckDB reference query over the same tables."""

from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from shelfline.schemas import TABLE_SCHEMAS


def connect(folder: Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        path = folder / f"{table}.parquet"
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{pattern}')"
        )
    return connection


def assert_matches_sql(df: DataFrame, query: str, folder: Path) -> None:
    """Assert equal columns and rows, including duplicates. Ignore the free-text ``message``."""
    df = df.drop("message")
    relation = connect(folder).sql(query)
    assert df.columns == relation.columns
    actual = sorted(map(_flatten, df.toArrow().to_pylist()), key=_non_float_key)
    expected = sorted(map(_flatten, relation.fetchall()), key=_non_float_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _non_float_key(actual_row) == _non_float_key(expected_row)
        assert _float_values(actual_row) == pytest.approx(
            _float_values(expected_row), rel=1e-9, abs=1e-9
        )


def _flatten(value: object) -> list:
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return [len(value), *(leaf for item in value for leaf in _flatten(item))]
    return [value]


def _non_float_key(row: list) -> list[str]:
    return ["float" if isinstance(value, float) else repr(value) for value in row]


def _float_values(row: list) -> list[float]:
    return [value for value in row if isinstance(value, float)]
