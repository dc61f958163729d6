"""Helpers for comparing query results with reference SQL run in DuckDB."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerloom.schema import EXTRACTS


def run_sql(sql: str, data_dir: Path | str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'; SET threads = 2")
        for table_name in EXTRACTS:
            path = Path(data_dir, f"{table_name}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def _row_multiset(table: pa.Table) -> Counter:
    def normalize_column(column: pa.ChunkedArray) -> list:
        if pa.types.is_floating(column.type):
            return [
                None if value is None else float(f"{value:.12g}")
                for value in column.to_pylist()
            ]
        return column.to_pylist()

    return Counter(zip(*map(normalize_column, table.columns)))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    actual_items, expected_items = (
        [(field.name, str(field.type)) for field in table.schema]
        for table in (actual, expected)
    )
    assert (
        actual_items == expected_items
    ), f"columns {actual_items}, not {expected_items}"
    actual_items = _row_multiset(actual)
    expected_items = _row_multiset(expected)
    extra = list(actual_items - expected_items)
    missing = list(expected_items - actual_items)
    assert not (
        extra or missing
    ), f"{len(extra)} surplus: {extra[:3]}; {len(missing)} missing: {missing[:3]}"
