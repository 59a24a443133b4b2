"""Helpers for running queries and comparing results."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from corate.plans import shards
from corate.sources.schemas import INPUT_TABLES

# Engines sum in different orders, so rounded values can differ in the last digit: 1e-6 for scores, 1e-9 otherwise.
_SCORE_TOLERANCE = 1.1e-6
_TOLERANCE = 2.1e-9
_SCORE_COLUMNS = {"predicted_score", "average_score", "mae", "rmse"}


@contextmanager
def in_background(run: Callable, cases: Iterable) -> Iterator[dict[object, Future]]:
    """Submit ``run`` to a thread pool for each case. Jobs on tiny tables mostly wait, so concurrency saves time."""
    pool = ThreadPoolExecutor(4)
    try:
        yield {case: pool.submit(run, case) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)


def get_selected_params(request: pytest.FixtureRequest) -> list[dict]:
    """Return the parameters of the selected tests that use this fixture in the requesting module."""
    items = [item for item in request.session.items if item.module is request.module]
    return [
        item.callspec.params
        for item in items
        if request.fixturename in item.fixturenames
    ]


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def count_shuffled_rows(spark: SparkSession) -> int:
    """Return the cumulative number of shuffle records written by the session."""
    metrics = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
    )
    return metrics.metricRegistry().counter("shuffleRecordsWritten").getCount()


def get_query_plan(df: DataFrame, capsys: pytest.CaptureFixture) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in INPUT_TABLES:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame's rows as a sorted list of tuples."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()),
        key=_row_sort_key,
    )


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_table(df.toArrow(), run_sql(sql, data_dir))


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names and rows match, ignoring row order and allowing for floating-point tolerance."""
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    tolerances = [
        (
            _SCORE_TOLERANCE
            if field.name in _SCORE_COLUMNS or field.type == pa.float32()
            else _TOLERANCE
        )
        for field in actual.schema
    ]
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert got == wanted or all(
            map(_is_close, got, wanted, tolerances)
        ), f"{got} != {wanted}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*table.to_pydict().values()), key=_row_sort_key)


def _row_sort_key(row: tuple) -> list:
    return [
        (value is None, 0 if value is None or isinstance(value, list) else value)
        for value in row
    ]


def _is_close(got, wanted, tolerance: float) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return got == wanted or abs(got - wanted) <= tolerance
    if isinstance(got, dict) and isinstance(wanted, dict):
        return got.keys() == wanted.keys() and _is_close(
            list(got.values()), list(wanted.values()), tolerance
        )
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(
            _is_close(a, b, tolerance) for a, b in zip(got, wanted)
        )
    return got == wanted
