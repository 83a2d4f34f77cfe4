"""Helpers for comparing Spark results with DuckDB query results on the same snapshot."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from wardhouse.plans.snapshot import TABLE_SCHEMAS


def run_sql(statement, data_dir):
    """Register the snapshot tables as DuckDB views, run a SQL statement and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(statement))


def _normalize_to_utc(table):
    utc_type = pa.timestamp("us", "UTC")
    fields = [
        field.with_type(utc_type) if getattr(field.type, "tz", None) else field
        for field in table.schema
    ]
    return table.cast(pa.schema((field.name, field.type) for field in fields))


def _sort_rows(table):
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_tables(actual, expected):
    """Assert that two Arrow tables have equal schemas and rows, ignoring row order. Floats are compared approximately."""
    actual = _normalize_to_utc(actual)
    expected = _normalize_to_utc(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-12, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            assert (
                actual[name].cast(pa.string()).to_pylist()
                == expected[name].cast(pa.string()).to_pylist()
            ), name


def assert_same_frames(actual, expected):
    """Assert that two Spark DataFrames are equal, ignoring row order."""
    assert_same_tables(actual.toArrow(), expected.toArrow())
