"""Helpers for comparing a job's output with its reference SQL query."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from assaylake import schemas
from assaylake.plans.sql import load_sql


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run DuckDB SQL over views of the Parquet source tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in schemas.TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return conn.sql(sql).to_arrow_table()


def run_reference_sql(query_name: str, data_dir: str | Path) -> list[dict]:
    """Run the named reference query and return its rows."""
    return run_sql(load_sql(query_name), data_dir).to_pylist()


def assert_matches_sql(
    result_df: DataFrame, query_name: str, data_dir: str | Path
) -> int:
    """Assert that ``result_df`` matches the named reference query, and return the row count."""
    return assert_same_table(
        result_df.toArrow(), run_sql(load_sql(query_name), data_dir)
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> int:
    """Assert equal columns, types and rows in any order, with a float tolerance for summation order."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_same_value, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert actual.num_rows == expected.num_rows
    return actual.num_rows


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        floats = [round(value, 7) for value in row if isinstance(value, float)]
        return [repr(value) for value in row if not isinstance(value, float)], floats

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _same_value(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
