"""Helpers for running reference SQL queries and comparing tables regardless of row order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetmix.definitions import build_sql_definition
from fleetmix.sources.tables import EDITIONS, FUEL, REVISIONS, TYPES

Rows = DataFrame | pa.Table | Iterable[tuple]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in (FUEL, TYPES, EDITIONS, REVISIONS):
            if Path(table.path(data_dir)).exists():
                source = f"read_parquet('{table.path(data_dir)}')"
                connection.execute(
                    f"CREATE VIEW {table.name} AS SELECT * FROM {source}"
                )
        return pa.table(connection.sql(sql).arrow())


def run_reference_query(name: str, data_dir: str) -> pa.Table:
    """Run the SQL definition `name` over the tables in `data_dir`."""
    return run_sql(build_sql_definition(name), data_dir)


def run_reference_query_as_pandas(name: str, data_dir: str) -> pd.DataFrame:
    return run_reference_query(name, data_dir).to_pandas()


def as_tuples(rows: Rows) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns)))
    return [tuple(row) for row in rows]


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that the rows match in any order, counting duplicates and allowing float rounding."""
    actual_rows, expected_rows = (
        sorted(as_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    mismatches = [
        (a, b) for a, b in zip(actual_rows, expected_rows) if not _rows_match(a, b)
    ]
    assert not mismatches and len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows against {len(expected_rows)}; first differences: {mismatches[:2]}"


def _sort_key(row: tuple) -> tuple:
    def format_value(value) -> str:
        return (
            f"{round(value, 6) + 0.0:.7g}" if isinstance(value, float) else str(value)
        )

    exact_values = [
        format_value(value)
        for value in row
        if not isinstance(value, float) and value is not None
    ]
    return exact_values, [format_value(value) for value in row]


def _rows_match(one: tuple, other: tuple) -> bool:
    return one == other or (
        len(one) == len(other) and all(map(_values_match, one, other))
    )


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
