"""Compare Spark results with DuckDB's or with each other, ignoring row order."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from linksieve.sources.tables import SCHEMAS, table_path


def load_rows(data_dir, table):
    """Read a Parquet table into a list of dicts."""
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def run_sql(statement, data_dir):
    """Run a DuckDB statement against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(table_path(data_dir, table))
            if path.exists():
                source = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS FROM read_parquet('{source}')"
                )
        return pa.table(connection.sql(statement))


def _normalize_type(data_type):
    if pa.types.is_timestamp(data_type):
        return "timestamp"
    if pa.types.is_list(data_type):
        return f"list of {data_type.value_type}"
    return str(data_type)


def _sort_key(row):
    """Sort by non-float values first so that floating-point error cannot reorder rows."""
    exact_values = [
        repr(value.astimezone(UTC) if isinstance(value, datetime) else value)
        for value in row
        if not isinstance(value, float)
    ]
    return exact_values, [value for value in row if isinstance(value, float)]


def _sorted_rows(table):
    columns = [column.to_pylist() for column in table.columns]
    return sorted(zip(*columns, strict=True), key=_sort_key)


def _is_close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that two DataFrames or Arrow tables have the same column names, types and values."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    schemas = [
        [(f.name, _normalize_type(f.type)) for f in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"columns {schemas[0]} != {schemas[1]}"
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)} rows"
    for left, right in zip(_sorted_rows(actual), _sorted_rows(expected), strict=True):
        assert all(map(_is_close, left, right)), f"{left} != {right}"
