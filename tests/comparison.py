"""Compare a job's result with its reference SQL query, run by DuckDB over the same files."""

import os

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from macroloom.sources.schemas import SCHEMAS

ABSOLUTE_TOLERANCE = 1e-9
RELATIVE_TOLERANCE = 1e-7


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory database with a view for each source table in ``data_dir``."""
    conn = duckdb.connect()
    for name in SCHEMAS:
        path = f"{data_dir}/{name}.parquet"
        if os.path.exists(path):
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            conn.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return conn


def _fetch_sorted(
    conn: duckdb.DuckDBPyConnection, table: str
) -> tuple[list[tuple], pa.Table]:
    columns = [column[:2] for column in conn.execute(f"DESCRIBE {table}").fetchall()]
    # Sort by floating-point columns last so that rounding differences cannot reorder rows.
    order_by = ", ".join(
        f'"{name}"' for name, _ in sorted(columns, key=lambda c: c[1] == "DOUBLE")
    )
    return columns, conn.sql(f"FROM {table} ORDER BY {order_by}").to_arrow_table()


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> int:
    """Assert that column names, types and rows match the query result; return the row count."""
    conn = connect_duckdb(data_dir)
    conn.register("actual", result.toArrow())
    conn.execute(f"CREATE TABLE expected AS {query}")
    actual_columns, actual = _fetch_sorted(conn, "actual")
    expected_columns, expected = _fetch_sorted(conn, "expected")
    assert actual_columns == expected_columns, f"{actual_columns} != {expected_columns}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for name, column_type in expected_columns:
        if column_type == "DOUBLE":
            actual_values = actual[name].to_numpy()
            expected_values = expected[name].to_numpy()
            matches = np.isclose(
                actual_values,
                expected_values,
                RELATIVE_TOLERANCE,
                ABSOLUTE_TOLERANCE,
                equal_nan=True,
            )
            matches &= (
                actual[name].is_null().to_numpy() == expected[name].is_null().to_numpy()
            )
        elif actual[name].equals(expected[name]):
            continue
        else:
            pairs = zip(
                actual[name].to_pylist(), expected[name].to_pylist(), strict=True
            )
            matches = np.array(
                [
                    actual_value == expected_value
                    for actual_value, expected_value in pairs
                ]
            )
        mismatch_indices = np.flatnonzero(~matches)[:2]
        assert matches.all(), (
            f"{name} differs in {(~matches).sum()} rows: "
            f"{actual.take(mismatch_indices).to_pylist()} instead of {expected.take(mismatch_indices).to_pylist()}"
        )
    return len(actual)
