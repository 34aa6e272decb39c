"""Tests for watermark-based incremental ingestion into landing tables."""

from datetime import datetime, timedelta

import pytest

from spoolhouse.plans.ingest import is_from_last_load, ingest_table, assign_load_runs
from spoolhouse.plans.registry import RegistryEntry, read_entries
from spoolhouse.sources.files import Folder
from spoolhouse.sources.folders import FolderSource
from spoolhouse.sources.increments import DataFrameSource, Increment
from tests.support import (
    get_physical_plan,
    collect_sorted,
    track_scanned_rows,
    stopped_at,
)

REGISTRY_SCHEMA = (
    "source_table string, destination_table string, incremental_column string"
)
PARTS_SCHEMA = "Id int, RowVersion int, ModifiedDt timestamp_ntz"

WATERMARK = datetime(2025, 3, 9, 2, 30, 0, 123456)
TICK = timedelta(microseconds=1)
WEEK = timedelta(days=7)


@pytest.fixture
def source(frame):
    return lambda rows, schema=PARTS_SCHEMA: DataFrameSource(
        {"Parts": frame(rows, schema)}
    )


def test_ingests_only_rows_strictly_above_watermark(table, source):
    entry = RegistryEntry("Parts", "parts", mark_column="modifieddt")
    assert (
        ingest_table(entry, source([(1, 1, WATERMARK), (2, 2, None)]), table).row_count
        == 2
    )

    updated_source = source(
        [
            (3, 3, WATERMARK),
            (4, 4, WATERMARK + TICK),
            (5, 5, None),
            (6, 6, WATERMARK - TICK),
        ]
    )
    assert collect_sorted(ingest_table(entry, updated_source, table).rows(), "Id") == [
        (4,)
    ]
    assert ingest_table(entry, updated_source, table).row_count == 0
    assert table.version().number == 2
    assert collect_sorted(table.read().where(is_from_last_load(table)), "Id") == [(4,)]


def test_lookback_recovers_rows_missed_by_watermark_without_duplicates(table, source):
    entry = RegistryEntry("Parts", "parts", mark_column="ModifiedDt", lookback=WEEK)
    ingest_table(entry, source([(1, 1, WATERMARK)]), table)

    timestamps = [
        WATERMARK,
        WATERMARK,
        WATERMARK + TICK,
        None,
        WATERMARK - WEEK,
        WATERMARK - WEEK - TICK,
    ]
    updated_source = source(
        [(1, version, ts) for version, ts in enumerate(timestamps, start=1)]
    )
    reasons = collect_sorted(
        ingest_table(entry, updated_source, table).rows_with_reason(),
        "RowVersion",
        "reason",
    )
    assert reasons == [(2, "tie"), (3, "new"), (4, "undated"), (5, "late")]
    assert ingest_table(entry, updated_source, table).row_count == 0


def test_lookback_without_row_versions_ingests_null_timestamp_row_once(table, source):
    entry = RegistryEntry("Parts", "parts", mark_column="ModifiedDt", lookback=WEEK)
    parts_source = source(
        [(1, WATERMARK), (2, None)], "Id int, ModifiedDt timestamp_ntz"
    )
    assert [ingest_table(entry, parts_source, table).row_count for _ in range(2)] == [
        2,
        0,
    ]


def test_lookback_scans_only_recent_loads_in_landing_table(spark, table):
    entry = RegistryEntry(
        "Parts", "parts", mark_column="ModifiedDt", lookback=timedelta(minutes=5)
    )
    modified_expr = (
        "TIMESTAMP_NTZ '2025-01-01' + make_dt_interval(0, 0, int(id)) AS ModifiedDt"
    )
    for batch in range(1, 6):
        df = spark.range(batch * 1000).selectExpr(
            "id AS Id", "id AS RowVersion", modified_expr
        )
        source = DataFrameSource(
            {"Parts": spark.createDataFrame(df.toArrow(), df.schema)}
        )
        with track_scanned_rows(spark) as scan_counts:
            assert ingest_table(entry, source, table).row_count == 1000
    assert max(scan_counts) == 2000


def test_ingested_at_increases_past_future_timezone_aware_timestamps(
    spark, table, source
):
    table.overwrite(
        spark.sql("SELECT 1 AS Id, TIMESTAMP '2999-01-01 00:00:00' AS ingested_at")
    )
    ingest_table(
        RegistryEntry("Parts", "parts", mark_column="Id"),
        source([(2,)], "Id int"),
        table,
    )
    assert table.read().orderBy("ingested_at", ascending=False).first().Id == 2
    assert collect_sorted(table.read().where(is_from_last_load(table)), "Id") == [(2,)]


def test_string_watermark_is_compared_as_declared_type(table, source):
    entry = RegistryEntry("Parts", "parts", mark_column="Serial", mark_type="bigint")
    ingest_table(entry, source([("9",), ("10",)], "Serial string"), table)
    second_load = ingest_table(
        entry, source([("9",), ("10",), ("11",)], "Serial string"), table
    )
    assert collect_sorted(second_load.rows(), "Serial") == [("11",)]


def test_interrupted_append_preserves_watermark_and_late_commits_are_skipped(
    table, source
):
    entry = RegistryEntry("Parts", "parts", mark_column="Id")
    first_load = ingest_table(entry, source([(2,)], "Id int"), table)
    full_source = source([(1,), (2,), (3,)], "Id int")
    with stopped_at(Folder, "publish_json"):
        ingest_table(entry, full_source, table)
    second_load = ingest_table(entry, full_source, table)
    load_runs_df = assign_load_runs(
        full_source.read("Parts"), [first_load, second_load], "Id"
    )
    assert collect_sorted(load_runs_df) == [(1, None), (2, 1), (3, 2)]


def test_watermark_filter_is_pushed_down_to_folder_source(spark, data_dir):
    df = FolderSource(spark, data_dir / "sf0.001").read("Scans", Increment("Id", 12))
    assert "GreaterThan(Id,12)" in get_physical_plan(df)


def test_optional_registry_columns_override_incremental_column(frame):
    schema = f"{REGISTRY_SCHEMA}, watermark_column string, merge_keys array<string>, lookback_days int"
    [entry] = read_entries(
        frame([("Parts", "parts", "Id", "Edited", ["A", "B"], 7)], schema)
    )
    assert (entry.merge_keys, entry.mark_column, entry.lookback) == (
        ("A", "B"),
        "Edited",
        WEEK,
    )
