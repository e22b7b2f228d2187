"""Helpers for comparing Spark results against DuckDB reference results."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from acoledger import sql_files


class SqlResults:
    """Run the library's SQL files in DuckDB over a directory of raw tables, caching each result."""

    def __init__(self, raw_dir: str):
        self.connection = duckdb.connect()
        self._computed: set[str] = set()
        for path in Path(raw_dir).glob("*.parquet"):
            self.connection.read_parquet(str(path)).create_view(path.stem)

    def __getitem__(self, name: str) -> pa.Table:
        return self.run(f"SELECT * FROM {name}", name)

    def run(self, sql: str, *dependencies: str) -> pa.Table:
        """Run a query over the raw tables and the results named in ``dependencies``."""
        for name in dependencies:
            for table_name in (*sql_files.resolve_dependencies(name), name):
                if table_name not in self._computed:
                    self.connection.execute(
                        f"CREATE TABLE {table_name} AS {sql_files.body(table_name)}"
                    )
                    self._computed.add(table_name)
        return self.connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same rows, ignoring order.

    Floating-point columns are compared with a tolerance of 1e-9; all others must match exactly.
    """
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert actual.num_rows == expected.num_rows
    fields = sorted(actual.schema, key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in fields]
    left = actual.sort_by(sort_keys)
    right = pa.table({f.name: expected[f.name].cast(f.type) for f in fields}).sort_by(
        sort_keys
    )
    for field in fields:
        actual_col, expected_col = left[field.name], right[field.name]
        if actual_col.equals(expected_col):
            continue
        if pa.types.is_floating(field.type):
            matches = np.isclose(
                actual_col.to_numpy(), expected_col.to_numpy(), rtol=1e-9, atol=1e-9
            )
            matches |= (
                actual_col.is_null().to_numpy() & expected_col.is_null().to_numpy()
            )
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ]
            )
        first_mismatch = int(np.argmin(matches))
        assert matches.all(), (
            f"{field.name} differs in {(~matches).sum()} rows, first in "
            f"{left.slice(first_mismatch, 1).to_pylist()} against {right.slice(first_mismatch, 1).to_pylist()}"
        )
