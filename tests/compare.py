"""Helpers for comparing tables regardless of row order, with a floating-point tolerance."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ratewright.schemas import LANDING_SCHEMAS


def run_sql(data_dir: str | Path, statement: str) -> pa.Table:
    """Run a DuckDB SQL statement against the landing tables in ``data_dir``, and return the result."""
    with duckdb.connect() as connection:
        for table in LANDING_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match. The non-float scalar columns must uniquely identify a row."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        field.name
        for field in actual.schema
        if not (pa.types.is_floating(field.type) or field.type.num_fields)
    ]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in sort_keys])
        for table in (actual, expected)
    )
    for name in actual.column_names:
        _assert_same_values(
            name, actual[name].combine_chunks(), expected[name].combine_chunks()
        )


def _assert_same_values(name: str, actual: pa.Array, expected: pa.Array) -> None:
    assert actual.is_null().equals(
        expected.is_null()
    ), f"{name} has nulls in other places"
    actual, expected = actual.drop_null(), expected.drop_null()
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(
            pc.list_value_length(expected)
        ), f"{name} has other lengths"
        _assert_same_values(name, actual.flatten(), expected.flatten())
    elif pa.types.is_struct(actual.type):
        for field in actual.type:
            _assert_same_values(
                f"{name}.{field.name}",
                actual.field(field.name),
                expected.field(field.name),
            )
    else:
        assert actual.type == expected.type, name
        actual_values, expected_values = (
            array.to_numpy(zero_copy_only=False) for array in (actual, expected)
        )
        if pa.types.is_floating(actual.type):
            np.testing.assert_allclose(
                actual_values, expected_values, rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            np.testing.assert_array_equal(actual_values, expected_values, err_msg=name)
