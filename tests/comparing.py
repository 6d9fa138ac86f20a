"""Helpers for querying a data folder with DuckDB and comparing tables regardless of row order."""

from __future__ import annotations

import math
import re
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, folder: str | Path) -> pa.Table:
    """Run ``sql`` in DuckDB with each Parquet table in the folder registered as a view."""
    with duckdb.connect(
        config={"memory_limit": "8GB", "temp_directory": ""}
    ) as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that both tables have the same columns and rows. Floating-point values may differ by ``tolerance``."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    sort_columns = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]

    def sort_rows(table: pa.Table) -> list[dict[str, Any]]:
        return sorted(
            table.to_pylist(),
            key=lambda row: repr([row[name] for name in sort_columns]),
        )

    for row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert all(
            _values_match(row[name], expected_row[name], tolerance) for name in row
        ), f"{row} != {expected_row}"


def _values_match(actual: Any, expected: Any, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return type(actual) is type(expected) and actual == expected


def physical_plan(rows: DataFrame) -> str:
    """Return the output of ``explain`` as a string."""
    with redirect_stdout(StringIO()) as output:
        rows.explain()
    return output.getvalue()


def shuffled_columns(rows: DataFrame) -> list[list[str]]:
    """Return the input column names of each shuffle in the physical plan."""
    with redirect_stdout(StringIO()) as output:
        rows.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", output.getvalue())
    return [re.findall(r"(\w+)#\d+", columns) for columns in exchange_inputs]
