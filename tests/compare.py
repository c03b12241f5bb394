"""Compare Spark results with equivalent DuckDB queries."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from tests.builders import SCHEMAS, sorted_rows


def run_sql(data_dir: Path | str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def fetch_sql_rows(data_dir: Path | str, query: str) -> list[tuple]:
    return sorted_rows(run_sql(data_dir, query))


def assert_matches_sql(actual: pa.Table, data_dir: Path | str, query: str) -> None:
    """Assert that columns, types and rows match the query result, ignoring row order and floating-point rounding."""
    expected = run_sql(data_dir, query)
    assert _columns(actual) == _columns(
        expected
    ), f"got {_columns(actual)}, expected {_columns(expected)}"
    for got, wanted in zip(sorted_rows(actual), sorted_rows(expected)):
        assert got == wanted or all(
            map(_approx_equal, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"got {actual.num_rows} rows, expected {expected.num_rows}"


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _approx_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
