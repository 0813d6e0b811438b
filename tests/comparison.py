"""Helpers for comparing Spark results with DuckDB queries over the same tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``df`` matches the query's schema and rows, in any row order and within floating-point tolerance."""
    assert_same_rows(df.toArrow(), run_sql(query, data_dir))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in expected.column_names:
        _assert_same_column(
            name, actual[name].combine_chunks(), expected[name].combine_chunks()
        )


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _assert_same_column(name: str, actual: pa.Array, expected: pa.Array) -> None:
    assert actual.is_null().equals(expected.is_null()), f"nulls differ in {name}"
    if pa.types.is_list(expected.type):
        assert actual.value_lengths().equals(
            expected.value_lengths()
        ), f"lengths differ in {name}"
        _assert_same_column(name, actual.flatten(), expected.flatten())
        return
    assert actual.type == expected.type, f"types differ in {name}"
    if pa.types.is_floating(expected.type):
        values = [
            column.to_numpy(zero_copy_only=False) for column in (actual, expected)
        ]
        np.testing.assert_allclose(*values, rtol=1e-9, atol=2e-9, err_msg=name)
    else:
        assert actual.to_pylist() == expected.to_pylist(), f"values differ in {name}"
