"""Compare results regardless of row order."""

from collections.abc import Collection
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from halfspace.sources.export import EXPORTED_TABLES

# Means, standard deviations and interpolated values may differ by rounding error. Other doubles must match exactly.
INEXACT_COLUMNS = {
    "xt_mean",
    "xt_std",
    "xt_q25",
    "xt_median",
    "xt_q75",
    "median_x_m",
    "median_y_m",
    "median_pass_m",
    "long_pass_m",
    "team_share",
}


def run_sql(sql: str, export_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``export_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in EXPORTED_TABLES:
            path = Path(export_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def _sort_rows(table: pa.Table, inexact: Collection[str]) -> pa.Table:
    return table.sort_by(
        [(name, "ascending") for name in table.column_names if name not in inexact]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    inexact: Collection[str] = INEXACT_COLUMNS,
) -> None:
    """Assert that column names, order and types match, and that rows match in any order, including duplicates."""
    actual, expected = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_rows(actual, inexact), _sort_rows(expected, inexact)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if name in inexact:
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{name} is null in other rows"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-12,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            row = pc.index(
                pc.coalesce(
                    pc.equal(actual_col, expected_col),
                    pc.and_(actual_col.is_null(), expected_col.is_null()),
                ),
                False,
            ).as_py()
            raise AssertionError(
                f"{name}: {actual.slice(row, 1).to_pylist()} != {expected.slice(row, 1).to_pylist()}"
            )
