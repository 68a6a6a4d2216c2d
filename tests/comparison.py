"""Run SQL over a dataset directory with DuckDB, and compare tables regardless of row order."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

RELATIVE_TOLERANCE = 1e-9

# Subtracting nearly equal floats leaves an absolute error that does not shrink with the result.
ABSOLUTE_TOLERANCES = {
    "price_change": 1e-9,
    "volume_change": 1e-9,
    "correlation": 1e-9,
    "price_volatility": 1e-10,
    "avg_slippage_bps": 1e-7,
    "max_slippage_bps": 1e-7,
}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {field.name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=RELATIVE_TOLERANCE,
                atol=ABSOLUTE_TOLERANCES.get(field.name, 0),
                err_msg=field.name,
            )
        else:
            assert actual_col.equals(expected_col), f"values differ in {field.name}"


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
