"""Helpers for comparing Spark results with expected results from DuckDB or plain Python."""

from __future__ import annotations

from collections import Counter

import duckdb
import pyarrow as pa
from numpy.testing import assert_allclose
from pyspark.sql import DataFrame

from shelfwait.sources.catalog import get_table_filename
from shelfwait.sources.schemas import DECLARED_SCHEMAS
from shelfwait.statements import build_query


def run_duckdb_query(source: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in a source directory."""
    with duckdb.connect() as connection:
        for table in DECLARED_SCHEMAS:
            connection.sql(
                f"CREATE VIEW {table} AS FROM '{source}/{get_table_filename(table)}'"
            )
        return connection.sql(sql).to_arrow_table()


def run_reference_query(source: str, name: str) -> pa.Table:
    """Run the reference SQL query ``name`` against a source directory."""
    return run_duckdb_query(source, build_query(name))


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def collect_by_key(data: DataFrame | pa.Table, key: str) -> dict[object, dict]:
    """Collect rows into a dict indexed by the ``key`` column, which must be unique."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    rows_by_key = {row[key]: row for row in table.to_pylist()}
    assert len(rows_by_key) == table.num_rows
    return rows_by_key


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order; doubles use a tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types

    double_cols = [field.name for field in actual.schema if field.type == pa.float64()]
    exact_cols = [name for name in actual.schema.names if name not in double_cols]
    actual_values, expected_values = (
        Counter(collect_tuples(table.select(exact_cols)))
        for table in (actual, expected)
    )
    assert (
        (actual_values - expected_values).most_common(3)
        == (expected_values - actual_values).most_common(3)
        == []
    )
    for name in double_cols:
        sort_keys = [(column, "ascending") for column in (*exact_cols, name)]
        actual_values, expected_values = (
            table.sort_by(sort_keys)[name] for table in (actual, expected)
        )
        assert actual_values.is_null() == expected_values.is_null()
        assert_allclose(
            actual_values.drop_null(), expected_values.drop_null(), rtol=1e-12
        )
