"""Full change log reports shuffle once and stay correct with hot keys, nulls and duplicates."""

import random
from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.sql import DataFrame

from spoolhouse.functions.positions import format_position
from spoolhouse.reports import capture, history
from spoolhouse.sources import scratch
from tests.feeds import DELETE, INSERT, UPDATE
from tests.support import (
    sort_rows,
    get_physical_plan,
    position,
    collect_sorted,
    track_shuffled_rows,
)

ROW_COUNT = 120_000

COLUMNS = """
    capture_instance string, start_lsn binary, seqval binary, operation int,
    commit_time timestamp_ntz, record_id long, job_no string, amount_cents long
"""


def make_large_change_log(
    spark, transaction: str = "id DIV 4", record: str = "id % 40000"
) -> DataFrame:
    """Generate three months of updates. ``transaction`` and ``record`` are SQL over ``id``."""
    return spark.range(ROW_COUNT, numPartitions=4).selectExpr(
        "IF(id % 2 = 0, 'costs', 'pay') AS capture_instance",
        f"unhex(lpad(hex({transaction}), 20, '0')) AS start_lsn",
        "unhex(lpad(hex(id), 20, '0')) AS seqval",
        "4 AS operation",
        "make_timestamp_ntz(2025, int(id DIV 40000) + 1, 1, 0, 0, 0) AS commit_time",
        f"{record} AS record_id",
        "concat('J', id % 7) AS job_no",
        "id AS amount_cents",
    )


@pytest.fixture(params=["even", "hot keys"])
def odd_log(request, frame) -> DataFrame:
    """A synthetic change log with nulls in every column, duplicate rows and duplicate keys."""
    if request.param == "hot keys":
        request.getfixturevalue("tiny_hot_keys")
    choice = random.Random(3).choice
    start_lsns = [*map(position, range(200)), *[None, position(50)] * 50]
    key_values = (
        ["costs", "pay", None],
        start_lsns,
        [None, *map(position, range(30))],
        [None, 1, 2, 3, 4],
    )
    commit_times = [None, *[datetime(2025, month, 5) for month in (1, 2, 4, 5)]]
    record_values = commit_times, [*range(1, 100), *[None, 7] * 25]
    payload_values = [None, "J1", "J2"], [None, -5, 70]

    rows = [
        tuple(map(choice, key_values + record_values + payload_values))
        for _ in range(900)
    ]
    rows += [
        (*row[:4], *map(choice, record_values + payload_values)) for row in rows[::9]
    ]
    rows += [(*row[:6], *map(choice, payload_values)) for row in rows[::7]]
    return frame(rows + rows[::5], COLUMNS)


def format_optional_lsn(lsn: bytes | None) -> str | None:
    return lsn and format_position(lsn)


@pytest.mark.parametrize("transaction", ["id DIV 4", "IF(id % 5 = 0, 0, id DIV 4)"])
def test_transaction_summary_reshuffles_only_bulk_transactions(spark, transaction):
    with track_shuffled_rows(spark) as counts:
        capture.summarize_transactions(
            make_large_change_log(spark, transaction)
        ).collect()
    assert ROW_COUNT <= sum(counts) < 1.3 * ROW_COUNT


def test_transaction_summary_without_skew_uses_one_sort(spark):
    plan = get_physical_plan(
        capture.summarize_transactions(make_large_change_log(spark))
    )
    assert (
        plan.count("Exchange"),
        plan.count("Sort ["),
        plan.count("HashAggregate"),
    ) == (1, 1, 0)


def test_transaction_summary_keeps_nulls_and_duplicate_keys(odd_log):
    transactions = defaultdict(set)
    for row in odd_log.drop("job_no", "amount_cents").collect():
        transactions[format_optional_lsn(row.start_lsn)].add(row)
    expected = [
        (
            start_lsn,
            max((row.commit_time for row in rows if row.commit_time), default=None),
            len({row.capture_instance for row in rows}),
            len(
                {(row.capture_instance, row.record_id) for row in rows if row.record_id}
            ),
            *[
                sum(row.operation == code for row in rows)
                for code in (INSERT, UPDATE, DELETE)
            ],
        )
        for start_lsn, rows in transactions.items()
    ]
    assert collect_sorted(capture.summarize_transactions(odd_log)) == sort_rows(
        expected
    )


@pytest.mark.parametrize("record", ["id % 40000", "IF(id % 5 = 0, 0, id % 40000)"])
def test_month_end_balances_shuffle_each_change_at_most_once(spark, record):
    with track_shuffled_rows(spark) as counts:
        history.month_end_balances(
            make_large_change_log(spark, record=record)
        ).collect()
    assert sum(counts) < 1.05 * ROW_COUNT


@pytest.mark.parametrize(
    "record, share", [("id % 1000", 0.1), ("IF(id % 5 = 0, id, 0)", 0.25)]
)
def test_month_end_balances_preaggregate_hot_records_before_shuffle(
    spark, record, share
):
    with track_shuffled_rows(spark) as counts:
        history.month_end_balances(
            make_large_change_log(spark, record=record)
        ).collect()
    assert sum(counts) < share * ROW_COUNT


def test_month_end_balances_handle_nulls_late_rows_and_ties(odd_log):
    rows = odd_log.collect()
    amounts = defaultdict(list)
    for as_of in {row.commit_time for row in rows} - {None}:
        versions_by_record = defaultdict(list)
        for instance, *sort_key, commit_time, record_id, job_no, cents in rows:
            if commit_time is None or commit_time <= as_of:
                versions_by_record[instance, record_id].append(
                    (*sort_key, job_no, cents or 0)
                )
        for (instance, _), versions in versions_by_record.items():
            *_, operation, job_no, cents = sort_rows(versions)[-1]
            if operation not in (None, DELETE):
                amounts[as_of.date().replace(day=1), instance, job_no].append(cents)
    expected = [(*key, len(cents), sum(cents)) for key, cents in amounts.items()]
    assert collect_sorted(history.month_end_balances(odd_log)) == sort_rows(expected)


def test_backfill_plan_shuffles_each_change_once(spark):
    with track_shuffled_rows(spark) as counts:
        capture.plan_backfill(make_large_change_log(spark)).collect()
    assert ROW_COUNT <= sum(counts) < 1.05 * ROW_COUNT


def test_backfill_plan_leaves_only_its_result_in_the_shared_folder(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    plan_df = capture.plan_backfill(make_large_change_log(spark))
    assert [path.name.split("-")[0] for path in tmp_path.iterdir()] == ["backfill"]
    assert sum(row.change_count for row in plan_df.collect()) == ROW_COUNT


def test_backfill_plan_keeps_null_groups_and_counts_each_ordered_change_once(odd_log):
    change_counts = defaultdict(Counter)
    windows = defaultdict(Counter)
    for instance, start_lsn, *sort_key in sort_rows(
        {row[:4] for row in odd_log.collect()}
    ):
        change_counts[instance][format_optional_lsn(start_lsn)] += None not in sort_key
    for instance, transactions in change_counts.items():
        running_total = 0
        for start_lsn, count in transactions.items():
            windows[instance, 16 * running_total // transactions.total() + 1][
                start_lsn
            ] = count
            running_total += count
    expected = []
    for key, transactions in windows.items():
        lsns = [start_lsn for start_lsn in transactions if start_lsn] or [None]
        expected.append(
            (*key, lsns[0], lsns[-1], len(transactions), transactions.total())
        )
    assert collect_sorted(capture.plan_backfill(odd_log)) == sort_rows(expected)
