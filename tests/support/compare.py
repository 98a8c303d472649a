"""Helpers for order-insensitive comparison of query results."""

import math
from collections.abc import Callable
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema

from blotter.definitions import load_sql_definition, prepend_shared_views
from blotter.sources.schemas import SCHEMAS
from blotter.sources.tables import table_path


def run_in_duckdb(statement: str, source_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(source_dir, name))
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def expected(query: str, source_dir: str) -> pd.DataFrame:
    """Run a DuckDB query with the library's shared views available and return a pandas DataFrame."""
    return run_in_duckdb(prepend_shared_views(query), source_dir).to_pandas()


def assert_matches_definition(
    result_df: DataFrame, job: Callable, source_dir: str
) -> None:
    assert_same_rows(
        result_df.toArrow(), run_in_duckdb(load_sql_definition(job), source_dir)
    )


def assert_same_rows(actual_table: pa.Table, expected_table: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and using a 1e-9 tolerance for floats."""
    assert _columns(actual_table) == _columns(expected_table)
    assert actual_table.num_rows == expected_table.num_rows
    for row, expected_row in zip(
        _sorted_rows(actual_table), _sorted_rows(expected_table)
    ):
        assert row == expected_row or all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    return sorted(map(tuple, df.collect()), key=lambda row: list(map(_sort_key, row)))


def largest_partition_fraction(df: DataFrame) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def explain_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def _columns(table: pa.Table) -> str:
    return from_arrow_schema(table.schema, prefer_timestamp_ntz=True).simpleString()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_indices = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.field(index).type),
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [_sort_key(row[index]) for index in sort_indices]
    )


def _sort_key(value) -> tuple:
    return (0,) if value is None else (2,) if value != value else (1, value)


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other
