"""Compare a job's result against reference SQL run in DuckDB over the same input tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linehouse.schemas import INPUT_SCHEMAS


def create_duckdb_connection(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Create an in-process DuckDB connection with a view per input table, casting timestamps to naive UTC."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        columns = INPUT_SCHEMAS.get(path.stem, {"*": None})
        fields = (
            f"CAST({c} AS TIMESTAMP) AS {c}" if dtype == "timestamp" else c
            for c, dtype in columns.items()
        )
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT {', '.join(fields)} FROM '{files}'"
        )
    return connection


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that the schema and rows match, ignoring row order. Doubles use a relative tolerance of 1e-9."""
    connection = create_duckdb_connection(data_dir)
    connection.register("result", result.toArrow())
    fields = (
        f'CAST("{c}" AS TIMESTAMP) AS "{c}"' if dtype == "timestamp" else f'"{c}"'
        for c, dtype in result.dtypes
    )
    actual, expected = connection.sql(
        f"SELECT {', '.join(fields)} FROM result"
    ), connection.sql(sql)
    assert list(zip(actual.columns, actual.types)) == list(
        zip(expected.columns, expected.types)
    )

    double_columns = [name for name, dtype in result.dtypes if dtype == "double"]
    order_by = ", ".join(
        f'"{name}"'
        for name in sorted(result.columns, key=lambda name: name in double_columns)
    )
    actual, expected = (
        pa.table(relation.order(order_by).arrow()) for relation in (actual, expected)
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for name in result.columns:
        if name in double_columns:
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                1e-9,
                1e-12,
                err_msg=name,
            )
        elif not actual[name].equals(expected[name]):
            for actual_row, expected_row in zip(
                actual.to_pylist(), expected.to_pylist()
            ):
                assert (
                    actual_row[name] == expected_row[name]
                ), f"{name} differs: {actual_row} against {expected_row}"
