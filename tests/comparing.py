"""Helpers for running a job's reference SQL in DuckDB and comparing results row by row."""

import os

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa

from curbflow.definitions import prepend_shared_ctes
from curbflow.sources.tables import TABLE_SCHEMAS, table_path


def run_duckdb_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = table_path(data_dir, name)
            if os.path.exists(path):
                file_glob = f"{path}/*.parquet" if os.path.isdir(path) else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_glob}')"
                )
        return pa.table(connection.sql(statement))


def load_reference_rides(data_dir: str, condition: str) -> pd.DataFrame:
    """Load rides matching `condition`, indexed by offset, with validated times and cells computed by DuckDB."""
    statement = prepend_shared_ctes(f"SELECT * FROM located_rides WHERE {condition}")
    return (
        run_duckdb_sql(statement, data_dir)
        .to_pandas()
        .set_index("msg_offset")
        .sort_index()
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order. Only doubles are compared with a tolerance."""
    actual = _canonicalize(actual)
    expected = _canonicalize(expected)
    assert actual.schema == expected.schema, f"{actual.schema} is not {expected.schema}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for field in actual.schema:
        left, right = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            tolerance = 1e-9 if field.type == pa.float64() else 0
            matches = np.isclose(
                left.to_numpy(),
                right.to_numpy(),
                rtol=tolerance,
                atol=tolerance,
                equal_nan=True,
            )
            matches &= left.is_null().to_numpy() == right.is_null().to_numpy()
        elif left.equals(right):
            continue
        else:
            matches = np.array([a == b for a, b in zip(left, right)])
        if not matches.all():
            row_index = int(matches.argmin())
            raise AssertionError(
                f"{(~matches).sum()} values of {field.name} differ:"
                f" {actual.slice(row_index, 1).to_pylist()} instead of {expected.slice(row_index, 1).to_pylist()}"
            )


def _canonicalize(table: pa.Table) -> pa.Table:
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type
        for field in table.schema
    ]
    table = table.cast(pa.schema(zip(table.column_names, types)))
    sort_fields = sorted(table.schema, key=lambda field: field.type == pa.float64())
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
