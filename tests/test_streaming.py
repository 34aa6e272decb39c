"""Tests for streaming jobs, including checkpoint recovery after a mid-batch failure."""

import os
from datetime import datetime
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from spoolhouse.operators.enrich import FDI
from spoolhouse.operators.spans import coalesce_spans
from spoolhouse.sources.lake import LakeTable
from spoolhouse.streaming import changes, tables
from spoolhouse.streaming.batches import MicroBatch, read_file_stream
from spoolhouse.streaming.days import Days
from tests.feeds import CHANGE_COLUMNS, DELETE, UPDATE, make_change
from tests.support import position, collect_sorted, track_scanned_rows, stopped_at

PART_COLUMNS = """
    Id int, RowVersion int, ingested_at timestamp_ntz, OutsideDiameter double,
    PartMaterialThickness double, MaterialGroup string
"""


def make_part(part_id: int | None, row_version: int, day: int = 1) -> tuple:
    return part_id, row_version, datetime(2025, 1, day), 2.375, 0.15, " Carbon Steel "


def simulate_stream_crash(*failure_point):
    return stopped_at(*failure_point, seen_as=StreamingQueryException)


@pytest.fixture
def job_on_inbox(spark, frame, tmp_path):
    """Return a factory for runners that write one file per row list and run a job to completion."""
    input_dir = tmp_path / "inbox"
    file_numbers = count(1)
    input_dir.mkdir()

    def make_runner(schema: str, job, *job_args):
        def run(*batches: list[tuple]) -> None:
            for rows, number in zip(batches, file_numbers):
                pq.write_table(
                    frame(rows, schema).toArrow(), input_dir / f"{number}.parquet"
                )
                # Backdate each file's modification time to a month before the previous file's.
                os.utime(
                    input_dir / f"{number}.parquet",
                    (0, 1_700_000_000 - number * 30 * 86_400),
                )
            stream_df = read_file_stream(
                spark, str(input_dir), schema, files_per_batch=1
            )
            job(stream_df, *job_args, str(tmp_path / "progress")).awaitTermination()

        return run

    return make_runner


def test_ingests_each_row_exactly_once_regardless_of_id(job_on_inbox, table):
    run = job_on_inbox("Id int", tables.land_arrivals, table)
    run([(9,), (9,)])
    with simulate_stream_crash(LakeTable, "append"):
        run([(1,)])
    run()
    run()
    assert collect_sorted(table.read(), "Id") == [(1,), (9,), (9,)]
    assert table.read().columns == ["Id", "ingested_at"] and table.version().number == 2


def test_append_once_skips_replayed_batch(spark, table):
    df = spark.range(1)
    for stream_id, batch_id in [
        ("first", 0),
        ("first", 0),
        ("first", 1),
        ("second", 0),
    ]:
        MicroBatch(df, stream_id, batch_id).append_once(table, df)
    assert table.read().count() == 3


def test_coalesce_spans_preserves_widest_gaps():
    spans = [(9, 9), (1, 2), (2, 2), (4, 4), (30, 30)]
    assert coalesce_spans([], 2) == []
    assert coalesce_spans(spans, 9) == [(1, 2), (4, 4), (9, 9), (30, 30)]
    assert coalesce_spans(spans, 2) == [(1, 9), (30, 30)]
    assert coalesce_spans([*spans, (0, 20)], 9) == [(0, 20), (30, 30)]


def test_batch_prunes_loads_without_overlapping_days(table, frame):
    def make_days_df(*days: int | None):
        rows = [(day and datetime(2025, 1, day, 23, 59, 59), day or 0) for day in days]
        return frame(rows, "at timestamp_ntz, counter int")

    for df in (
        make_days_df(1, 3),
        make_days_df(10),
        make_days_df(20, 21),
        make_days_df(None),
    ):
        table.append(df, label=Days.of(df, "at", "counter").label)
    table.append(make_days_df(30))

    days = Days.of(make_days_df(None, 3, 20), "at", "counter")
    pruned_df = table.read_labelled(days.may_be_in)
    assert collect_sorted(pruned_df) == collect_sorted(
        make_days_df(None, 1, 3, 20, 21, 30)
    )
    assert collect_sorted(pruned_df.where(days.condition())) == collect_sorted(
        make_days_df(None, 3, 20)
    )


@pytest.mark.parametrize("counter", ["id", "unhex(lpad(hex(id), 20, '0'))"])
def test_batch_with_late_row_scans_only_matching_ranges(spark, table, counter):
    timestamp_expr = (
        "TIMESTAMP_NTZ '2025-01-01' + make_dt_interval(0, 0, int(id)) AS at"
    )
    history_df = spark.range(400_000, numPartitions=1).selectExpr(
        "id", timestamp_expr, f"{counter} AS counter"
    )
    table.append(history_df)
    days = Days.of(history_df.where("id = 7 OR id >= 399990"), "at", "counter")
    with track_scanned_rows(spark) as scanned_row_counts:
        assert len(table.read().where(days.condition()).collect()) == 11
    assert sum(scanned_row_counts) <= 50_000


def test_enrichment_deduplicates_within_and_across_batches(
    job_on_inbox, table, lookups
):
    run = job_on_inbox(PART_COLUMNS, tables.enrich_arrivals, table, lookups)
    run([make_part(None, 1), make_part(None, 1)], [make_part(None, 1, day=2)])
    run([make_part(None, 1), make_part(3, 3)], [])
    assert collect_sorted(table.read(), "row_version", FDI) == [
        (1, 2.0),
        (1, 2.0),
        (3, 2.0),
    ]


def test_late_update_does_not_restore_deleted_record(job_on_inbox, table):
    run = job_on_inbox(CHANGE_COLUMNS, changes.replicate_changes, table)
    run([make_change("costs", 5, DELETE)])
    run([make_change("costs", 4, UPDATE)])
    state = collect_sorted(table.read(), "is_deleted", "start_lsn", "amount_cents")
    assert state == [(True, position(5), None)]
