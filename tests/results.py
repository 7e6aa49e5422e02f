"""Helpers for comparing Spark results with expected rows, ignoring row order."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

# Doubles are compared to this many significant digits.
SIGNIFICANT_DIGITS = 11


def collect_row_counts(df: DataFrame, *columns: str) -> Counter[tuple]:
    """Collect rows as a multiset of tuples, using the given columns (all columns by default)."""
    return _count_rows((df.select(*columns) if columns else df).toArrow())


def assert_rows(
    df: DataFrame, columns: Sequence[str], expected: Iterable[tuple]
) -> None:
    _assert_same_rows(
        collect_row_counts(df, *columns),
        Counter(tuple(map(_round_float, row)) for row in expected),
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'")
    return connection


def read_records(data_dir: str, relation: str) -> list[dict]:
    """Read the rows of a table or SQL relation from an extract without using Spark."""
    return connect_duckdb(data_dir).sql(f"FROM {relation}").to_arrow_table().to_pylist()


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that the Spark and DuckDB results have the same column names, types and rows."""
    actual = df.toArrow()
    expected = connect_duckdb(data_dir).sql(statement).to_arrow_table()
    assert _get_column_types(actual) == _get_column_types(expected)
    _assert_same_rows(_count_rows(actual), _count_rows(expected))


def _assert_same_rows(actual: Counter[tuple], expected: Counter[tuple]) -> None:
    unexpected = actual - expected
    missing = expected - actual
    assert not unexpected and not missing, (
        f"{unexpected.total()} rows too many, such as {list(unexpected)[:3]}; "
        f"{missing.total()} rows missing, such as {list(missing)[:3]}"
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _count_rows(table: pa.Table) -> Counter[tuple]:
    columns = [
        [_round_float(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    return Counter(zip(*columns))


def _round_float(value: object) -> object:
    return (
        float(f"{value:.{SIGNIFICANT_DIGITS}g}") if isinstance(value, float) else value
    )
