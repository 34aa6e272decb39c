"""Shared test helpers for building small tables and comparing results."""

import math
import uuid
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager, suppress
from itertools import count
from pathlib import Path

import duckdb
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from spoolhouse.operators import joins, partitions
from spoolhouse.sources.lake import LakeTable

REGISTRY_SCHEMA = """
    source_table string, destination_table string, load_type string, incremental_column string
"""

_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "TIMESTAMP": "timestamp_ntz",
}


class SimulatedCrash(BaseException):
    """Simulates a process crash. Library code never catches this exception."""


@contextmanager
def stopped_at(
    owner: object, name: str, call: int = 1, seen_as=SimulatedCrash
) -> Iterator[None]:
    """Inject a failure before the ``call``-th call to ``owner.name`` and expect ``seen_as``."""
    original = getattr(owner, name)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) >= call:
            raise (
                SimulatedCrash if seen_as is SimulatedCrash else RuntimeError("stopped")
            )
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(seen_as):
        monkeypatch.setattr(owner, name, inject_failure)
        yield


def lower_hot_key_threshold(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the hot-key thresholds so that small tables exercise the skew-handling code paths."""
    monkeypatch.setattr(joins, "MIN_ROWS_PER_PROBE", 3)
    monkeypatch.setattr(partitions, "MIN_ROWS_OF_HOT_KEY", 20)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def track_scanned_rows(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Track rows read from files per stage. The yielded list is populated when the block exits."""
    return _track_stage_metric(spark, "inputRecords")


def track_shuffled_rows(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Track shuffle rows read per stage. The yielded list is populated when the block exits."""
    return _track_stage_metric(spark, "shuffleReadRecords")


@contextmanager
def _track_stage_metric(spark: SparkSession, metric: str) -> Iterator[list[int]]:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    status_store = jvm_sc.statusStore()
    job_ids = tracker.getJobIdsForGroup(job_group_id)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    for stage_id in stage_ids:
        # Long sessions evict skipped stages first, even recent ones. Those stages read no rows.
        with suppress(Py4JJavaError):
            counts.append(getattr(status_store.lastStageAttempt(stage_id), metric)())
    assert len(stage_ids) - len(counts) <= sum(
        status_store.job(job_id).numSkippedStages() for job_id in job_ids
    )


def find_unreferenced_folders(table: LakeTable) -> list[Path]:
    """Return the data folders that the table's current version does not reference."""
    referenced_folders = {path.split("/")[1] for path in table.version().paths}
    return [
        path
        for path in Path(table.path, "data").iterdir()
        if path.name not in referenced_folders
    ]


def position(number: int) -> bytes:
    return number.to_bytes(10, "big")


def sort_rows(rows: Iterable) -> list[tuple]:
    """Return rows as sorted tuples, ordering nulls first and comparing floats last."""

    def sort_key(row: tuple):
        exact_key = [(v is not None, 0 if isinstance(v, float) else v) for v in row]
        return exact_key, [v for v in row if isinstance(v, float)]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows((df.select(*columns) if columns else df).collect())


def run_sql(data_dir: Path, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return its schema and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        result = connection.sql(sql)
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, spark_types)), result.fetchall()


def assert_matches_sql(df: DataFrame, data_dir: Path, sql: str) -> None:
    """Assert that column names, types and rows match the SQL result, within float tolerance."""
    expected_dtypes, expected = run_sql(data_dir, sql)
    assert df.dtypes == expected_dtypes
    actual = collect_sorted(df)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, sort_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _values_match(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs
