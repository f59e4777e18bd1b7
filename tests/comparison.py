"""Helpers for comparing Spark results with DuckDB queries over the same files."""

import math
import re
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

# Absolute tolerances for columns derived from floating-point sums. Other floats only get rel_tol.
TOLERANCES = {"elasticity": 1e-9}


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"create view {path.stem} as select * from read_parquet('{files}')"
        )
    return connection


def assert_matches_sql(
    result: DataFrame | pa.Table, sql: str, data_dir: str | Path
) -> None:
    """Assert that column names, types and rows match, in order if `sql` ends in `order by`."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    with connect(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    if not re.search(r"order by (?:[^()]|\(\w+\))*\Z", sql):
        sort_fields = sorted(
            actual.schema, key=lambda field: pa.types.is_floating(field.type)
        )
        sort_keys = [(field.name, "ascending") for field in sort_fields]
        actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        for row_idx, pair in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            assert _values_match(*pair, TOLERANCES.get(name, 0)), [
                table.slice(row_idx, 1).to_pylist() for table in (actual, expected)
            ]


def _column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-15, abs_tol=tolerance)
    return actual == expected
