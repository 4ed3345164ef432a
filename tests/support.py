"""Test helpers to compare results with expected rows or DuckDB, inspect Spark execution and inject job failures."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

import tillwise
from tillwise.schemas import TABLES
from tillwise.sources import files

SQL_FILES = {
    path.stem: path
    for path in sorted(Path(tillwise.__file__).parent.glob("*/sql/*.sql"))
}


def statement(query_name: str) -> str:
    """Return the reference SQL for a query."""
    return SQL_FILES[query_name].read_text(encoding="utf-8")


def run_duckdb(folder: str, sql: str) -> duckdb.DuckDBPyConnection:
    """Run SQL in DuckDB against the tables in a source folder."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
        )
    return connection.execute(sql)


def rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_same_rows(
    result: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, with a float tolerance for differences in summation order."""

    def sort_rows(unsorted_rows: Iterable[Sequence]) -> list[Sequence]:
        return sorted(unsorted_rows, key=lambda row: [sort_key(value) for value in row])

    def sort_key(value) -> tuple:
        return value is None, round(value, 6) if isinstance(value, float) else value

    def values_match(actual_value, expected_value) -> bool:
        if isinstance(actual_value, float) and expected_value is not None:
            return math.isclose(
                actual_value, expected_value, rel_tol=1e-11, abs_tol=1e-9
            )
        return actual_value == expected_value

    actual = sort_rows(rows(result) if isinstance(result, DataFrame) else result)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    expected = run_duckdb(folder, sql)
    assert df.columns == [column[0] for column in expected.description]
    assert_same_rows(df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of each Parquet write in the `with` block, including intermediate tables."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
        yield plans


@contextmanager
def finished_tasks(spark: SparkSession) -> Iterator[list]:
    """Capture metrics for each task run in the `with` block. The list is populated on exit."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    task_metrics = []
    sc.addJobTag(tag)
    try:
        yield task_metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        tasks = jvm_sc.statusStore().taskList(stage_id, 0, 10_000)
        optional_metrics = (tasks.apply(i).taskMetrics() for i in range(tasks.size()))
        task_metrics.extend(
            option.get() for option in optional_metrics if option.isDefined()
        )


@contextmanager
def broadcast_rows(spark: SparkSession) -> Iterator[list[int]]:
    """Capture the row count of each broadcast in the `with` block. The list is populated on exit."""
    store = spark._jsparkSession.sharedState().statusStore()
    row_counts = []

    def to_list(scala_seq) -> list:
        return [scala_seq.apply(i) for i in range(scala_seq.size())]

    def get_execution_ids() -> set[int]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return {
            execution.executionId() for execution in to_list(store.executionsList())
        }

    previous_ids = get_execution_ids()
    yield row_counts
    for execution_id in get_execution_ids() - previous_ids:
        metric_values = {
            pair._1(): pair._2()
            for pair in to_list(store.executionMetrics(execution_id).toSeq())
        }
        for node in to_list(store.planGraph(execution_id).allNodes()):
            if node.name() == "BroadcastExchange":
                (rows_metric,) = (
                    metric
                    for metric in to_list(node.metrics())
                    if metric.name() == "number of output rows"
                )
                row_counts.append(
                    int(
                        metric_values.get(rows_metric.accumulatorId(), "0").replace(
                            ",", ""
                        )
                    )
                )


@contextmanager
def stopping_at_commit(folder: str, committed: bool = False) -> Iterator[None]:
    """Fail the job in the `with` block just before it commits to `folder`, or just after if `committed` is true."""
    original_mark = files.mark

    def mark_with_failure(spark, path: str) -> None:
        if committed or not path.startswith(folder):
            original_mark(spark, path)
        if path.startswith(folder):
            raise OSError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(files, "mark", mark_with_failure)
        yield
