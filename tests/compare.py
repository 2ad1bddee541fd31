"""Helpers for comparing Spark results with expected rows or DuckDB query results."""

import io
import math
from collections.abc import Callable
from contextlib import redirect_stdout
from pathlib import Path
from uuid import uuid4

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tallyworks.sources.tables import SCHEMAS

Rows = DataFrame | list


def connect_duckdb(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each input table in the directory."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(tables_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def assert_rows_equal(actual: Rows, expected: Rows, ordered: bool = False) -> None:
    """Assert that the rows match, including duplicates, with a small tolerance for floats."""
    left = _to_tuples(actual)
    right = _to_tuples(expected)
    if not ordered:
        left = sorted(left, key=_sort_key)
        right = sorted(right, key=_sort_key)
    assert len(left) == len(
        right
    ), f"{len(left)} rows, not {len(right)}: {left[:9]} / {right[:9]}"
    for left_row, right_row in zip(left, right):
        assert len(left_row) == len(right_row) and all(
            map(_values_match, left_row, right_row)
        ), f"{left_row} != {right_row}"


def assert_matches_sql(
    actual: DataFrame, sql: str, tables_dir: str, ordered: bool = False
) -> None:
    expected = connect_duckdb(tables_dir).sql(sql)
    assert actual.columns == expected.columns
    assert_rows_equal(actual, expected.fetchall(), ordered)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def count_shuffle_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return the number of shuffle records its jobs wrote."""
    return sum(
        stage.shuffleWriteRecords() for stage in _run_and_get_stages(spark, action)
    )


def count_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return the number of shuffle bytes its jobs wrote."""
    return sum(
        stage.shuffleWriteBytes() for stage in _run_and_get_stages(spark, action)
    )


def count_input_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return the number of input records its jobs read."""
    return sum(stage.inputRecords() for stage in _run_and_get_stages(spark, action))


def _run_and_get_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    sc, tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    tracked_ids = filter(sc.statusTracker().getStageInfo, stage_ids)
    return [jvm_sc.statusStore().lastStageAttempt(stage_id) for stage_id in tracked_ids]


def _to_tuples(rows: Rows) -> list[tuple]:
    return [
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [
        repr(value) if not isinstance(value, float) else "" for value in row
    ]
    return non_float_keys, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(found) is type(wanted) and found == wanted
