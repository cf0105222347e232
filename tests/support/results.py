"""Helpers for collecting and comparing results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from cartmill.definitions import get_reference_sql
from cartmill.sources.store import Store
from tests.support.tables import TABLES

# Disable auto-broadcast joins and partition coalescing so small tables get large-table plans.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark configuration.

    Previously unset keys are unset again on exit, because jobs only tune keys that are unset.
    """
    original_conf = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls last, using floating-point values only as tiebreakers."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (v is None, 0 if v is None or isinstance(v, float) else v) for v in row
        ]
        return exact_key, [v for v in row if isinstance(v, float)]

    return sorted(rows, key=sort_key)


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(collect_rows(df, *columns))


def collect_values(df: DataFrame, column: str) -> list:
    return [value for (value,) in rows_of(df, column)]


def collect_store_tables(spark: SparkSession, store_dir: str) -> dict[str, list[tuple]]:
    store = Store(spark, store_dir)
    return {name: rows_of(store.read(name)) for name in store.table_names}


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order: floats within a tolerance, all other values exactly."""
    approx_expected = [
        tuple(
            pytest.approx(v, rel=1e-9, nan_ok=True) if isinstance(v, float) else v
            for v in row
        )
        for row in sort_rows(expected)
    ]
    assert sort_rows(actual) == approx_expected


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in TABLES.values():
        connection.execute(
            f"CREATE VIEW {table.name} AS FROM '{data_dir}/{table.name}.parquet'"
        )
    return connection


def assert_matches_reference_sql(
    result_df: DataFrame, job: Callable, data_dir: str
) -> None:
    expected = connect_duckdb(data_dir).execute(get_reference_sql(job))
    assert result_df.columns == [column[0] for column in expected.description]
    assert_same_rows(collect_rows(result_df), expected.fetchall())
