"""Helpers for comparing results as multisets of rows, ignoring order."""

import math
from collections.abc import Iterable
from pathlib import Path
from types import SimpleNamespace

import duckdb
from pyspark.sql import DataFrame

from turnout.sources.dataset import TABLE_SCHEMAS, table_path
from turnout.statements import load_sql


def run_sql(sql: str, data_dir: Path | str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(table_path(str(data_dir), name))
            if path.exists():
                parquet_path = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{parquet_path}')"
                )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def read_archived_facts(data_dir: str) -> list[SimpleNamespace]:
    """Read flattened archive rows without using Spark."""
    columns, rows = run_sql(load_sql("archive_facts"), data_dir)
    return [SimpleNamespace(**dict(zip(columns, row))) for row in rows]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with a null-safe key. Floats are compared last so rounding cannot reorder rows."""

    def sort_key(row: tuple) -> list:
        non_floats = [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]
        return non_floats + [(True, value) for value in row if isinstance(value, float)]

    return sorted(
        rows,
        key=lambda row: [(not_null, str(type(v)), v) for not_null, v in sort_key(row)],
    )


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for found, wanted in zip(actual, expected):
        assert all(
            map(_values_match, found, wanted)
        ), f"found {found}, expected {wanted}"
    assert len(actual) == len(expected)


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
