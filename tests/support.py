"""Shared test helpers for locating sample extracts, querying them with DuckDB and comparing results."""

import importlib
import math
import os
import pkgutil
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from funnelmart import queries
from funnelmart.schemas import TableSpec
from funnelmart.sources.extract import SCHEMAS
from funnelmart.sources.tables import Table
from funnelmart.sources.warehouse import Warehouse


def sample_extract_path(scale: str) -> str:
    """Return the sample extract directory for a scale factor, such as ``sf0.001``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def queries_with_sql() -> dict[str, tuple[Callable, str]]:
    """Return ``(function, SQL)`` by name for each built-in query with a ``<NAME>_SQL`` constant in its module."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__):
        members = vars(
            importlib.import_module(f"{queries.__name__}.{module_info.name}")
        )
        for name, member in members.items():
            if callable(member) and f"{name.upper()}_SQL" in members:
                queries_by_name[name] = (member, members[f"{name.upper()}_SQL"])
    return queries_by_name


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run DuckDB SQL over an extract's tables."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )
        return pa.table(connection.sql(sql))


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving their order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by a null-safe key that compares floats last to tolerate small rounding differences."""

    def sort_key(row: Sequence) -> tuple:
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect and sort rows for order-independent comparison."""
    return sort_rows(collect_tuples(result))


def _alike(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[Sequence]
) -> None:
    """Assert that two results contain the same rows, including duplicates, in any order."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = (
        collect_sorted_rows(expected)
        if isinstance(expected, DataFrame | pa.Table)
        else sort_rows(expected)
    )
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert len(left) == len(right) and all(
            map(_alike, left, right)
        ), f"got {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(result: DataFrame, sql: str, folder: str) -> None:
    """Assert that a DataFrame matches the columns, types and rows of a DuckDB query."""
    actual = result.toArrow()
    expected = run_sql(sql, folder)
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} against {expected.column_names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} against {expected.schema.types}"
    assert_rows_equal(actual, expected)


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of ``df.explain`` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def list_data_files(table: Table, folder: str = "") -> set[Path]:
    """Return the Parquet files in a table or one of its subdirectories. File names change on rewrite."""
    return set(Path(table.path, folder).rglob("part-*"))


def assert_same_tables(
    actual: Warehouse, expected: Warehouse, specs: Iterable[TableSpec]
) -> None:
    """Assert that the given tables contain the same rows in both warehouses."""
    for spec in specs:
        assert collect_sorted_rows(actual[spec].read()) == collect_sorted_rows(
            expected[spec].read()
        ), f"{spec.label} differs"


class Crash(Exception):
    """Raised to simulate a crash of the process running a job."""


@contextmanager
def crash_after_write(spec: TableSpec) -> Iterator[None]:
    """Inject a crash right after the first write to the given table and assert that the block raises."""
    original_write = Table._write

    def write_and_crash(table: Table, *args) -> None:
        original_write(table, *args)
        if table.spec is spec:
            raise Crash("simulated crash")

    with mock.patch.object(Table, "_write", write_and_crash), pytest.raises(
        Exception, match="simulated crash"
    ):
        yield
