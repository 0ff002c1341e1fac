"""Helpers for comparing query results with DuckDB, ignoring row order."""

from __future__ import annotations

import math
import os
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple

import duckdb
from pyspark.sql import DataFrame, Row

from storytide.plans.catalogue import build_sql_definition

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


class QueryResult(NamedTuple):
    """A query's column types, collected rows and physical plan."""

    dtypes: list[tuple[str, str]]
    rows: list[Row]
    plan: str

    @classmethod
    def of(cls, frame: DataFrame) -> QueryResult:
        return cls(frame.dtypes, frame.collect(), get_physical_plan(frame))


def get_physical_plan(frame: DataFrame) -> str:
    """Return the physical plan, which is the final executed plan once ``frame`` is collected."""
    return frame._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(frame: DataFrame, folder: str) -> int:
    """Collect ``frame`` and count the rows scanned from files under ``folder``."""

    def sum_scan_rows(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            is_in_folder = folder in node.relation().location().rootPaths().toString()
            return is_in_folder * node.metrics().apply("numOutputRows").value()
        if node_type.endswith("QueryStageExec"):
            return sum_scan_rows(node.plan())
        if node_type == "AdaptiveSparkPlanExec":
            return sum_scan_rows(node.executedPlan())
        return sum(
            sum_scan_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    frame.collect()
    return sum_scan_rows(frame._jdf.queryExecution().executedPlan())


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory database with a view for each Parquet table in ``folder``."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def sql_rows(folder: str, name: str) -> list[tuple]:
    return connect_duckdb(folder).sql(build_sql_definition(name)).fetchall()


def rows_of(frame: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples in a deterministic order."""
    return sort_rows(map(tuple, frame.collect()))


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls first, comparing floats last since they may differ by rounding error."""

    def sort_key(row: tuple) -> list:
        exact_values = [0 if isinstance(value, float) else value for value in row]
        return [(value is not None, value) for value in (*exact_values, *row)]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual, expected) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: QueryResult, folder: str, name: str) -> None:
    """Assert that the result has the same schema and rows as the SQL definition ``name``."""
    assert_matches_statement(result, folder, build_sql_definition(name))


def assert_matches_statement(result: QueryResult, folder: str, statement: str) -> None:
    connection = connect_duckdb(folder)
    expected = connection.sql(statement)
    expected_types = [
        SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(result.rows, expected.fetchall())


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-15)
    return found == wanted


def run_concurrently(tasks: dict[str, Callable]) -> dict[str, Future]:
    """Run independent Spark work concurrently. Small jobs are mostly idle, so this saves minutes."""
    with ThreadPoolExecutor(os.cpu_count()) as pool:
        return {name: pool.submit(task) for name, task in tasks.items()}
