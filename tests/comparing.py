"""Comparing a query's result with that of its SQL in DuckDB."""

from collections import Counter
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from devicetrail.crosscheck import load_crosscheck_sql
from devicetrail.sources.tables import SCHEMAS, table_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, query: Callable, data_dir: str) -> None:
    """The same columns of the same types, and the same rows in any order."""
    assert_same_table(result.toArrow(), run_sql(load_crosscheck_sql(query), data_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)}\n{_column_types(expected)}"
    actual_rows = _row_counts(actual)
    expected_rows = _row_counts(expected)
    surplus = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not surplus and not missing, (
        f"{len(surplus)} surplus rows such as {surplus[:3]}\n"
        f"{len(missing)} missing rows such as {missing[:3]}"
    )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _row_counts(table: pa.Table) -> Counter:
    def values(column: pa.ChunkedArray) -> list:
        if pa.types.is_timestamp(column.type):
            return column.cast(pa.int64()).to_pylist()
        if pa.types.is_floating(column.type):
            return [
                None if value is None else f"{value:.11g}"
                for value in column.to_pylist()
            ]
        if pa.types.is_nested(column.type):
            return [
                str(items and sorted(items, key=str)) for items in column.to_pylist()
            ]
        return column.to_pylist()

    return Counter(zip(*map(values, table.columns), strict=True))
