"""Tests for merging into tables by key."""

import pytest

from spoolhouse.operators import key_ranges
from spoolhouse.operators.merge import (
    MergeRule,
    RowCounts,
    read_last_merge_actions,
    merge_into,
    resolve_merge_key,
)
from spoolhouse.sources.files import Folder
from spoolhouse.sources.lake import LakeTable
from tests.support import collect_sorted, track_scanned_rows, stopped_at

COLUMNS = "id int, version int, text string"
STORED_ROWS = [(None, 1, "stray"), (1, 5, "one"), (2, 5, "two")]


@pytest.fixture
def target(table, frame) -> LakeTable:
    table.overwrite(frame(STORED_ROWS, COLUMNS))
    return table


def test_upsert_applies_nulls_and_older_versions_and_never_matches_null_keys(
    target, frame
):
    null_key_rows = [(None, 1, "stray")] * 2
    source_df = frame(
        [(1, 4, None), (1, 3, "older"), (3, 1, "new"), *null_key_rows], COLUMNS
    )
    assert merge_into(target, source_df, MergeRule(["id"], ["version"])) == RowCounts(
        3, 1, 0
    )
    expected = [*[(None, 1, "stray")] * 3, (1, 4, None), (2, 5, "two"), (3, 1, "new")]
    assert collect_sorted(target.read()) == expected


def test_only_newer_ignores_old_and_equal_versions(target, frame):
    rule = MergeRule(["id"], ["version"], only_newer=True, skip_keyless=True)
    source_df = frame([(1, 5, "same"), (2, 6, "newer"), (None, 9, "skipped")], COLUMNS)
    assert merge_into(target, source_df, rule) == RowCounts(updated=1)
    assert merge_into(target, source_df, rule) == RowCounts()
    assert collect_sorted(target.read()) == [
        (None, 1, "stray"),
        (1, 5, "one"),
        (2, 6, "newer"),
    ]


def test_full_snapshot_deletes_unmatched_rows_and_evolves_schema(target, frame):
    rule = MergeRule(["id"], full_snapshot=True)
    source_df = frame([("H1", 1), ("H3", 3)], "heat string, ID int")
    counts = merge_into(target, source_df, rule)
    assert counts == RowCounts(inserted=1, updated=1, deleted=2)
    actions = [(None, "deleted"), (1, "updated"), (2, "deleted"), (3, "inserted")]
    assert (
        collect_sorted(read_last_merge_actions(target), "id", "merge_action") == actions
    )

    expected = [(1, 5, "one", "H1"), (3, None, None, "H3")]
    assert collect_sorted(target.read()) == expected and target.version().row_count == 2
    assert merge_into(target, source_df, rule) == RowCounts(updated=2)
    assert collect_sorted(target.read()) == expected


def test_empty_snapshot_deletes_all_rows(target, frame):
    counts = merge_into(
        target, frame([], COLUMNS), MergeRule(["id"], full_snapshot=True)
    )
    assert counts == RowCounts(deleted=3) and target.read().isEmpty()


def test_duplicate_source_keys_require_ordering_columns(target, frame):
    with pytest.raises(Exception, match="the source repeats"):
        merge_into(
            target, frame([(1, 6, "a"), (1, 7, "b")], COLUMNS), MergeRule(["id"])
        )
    assert collect_sorted(target.read()) == STORED_ROWS


def test_rejects_reserved_partition_column_name(table, frame):
    with pytest.raises(ValueError, match="key_range"):
        merge_into(
            table, frame([(1, "A-F")], "id int, Key_Range string"), MergeRule(["id"])
        )


def test_interrupted_merge_leaves_table_unchanged(target, frame):
    with stopped_at(Folder, "publish_json"):
        merge_into(target, frame([(1, 6, "new")], COLUMNS), MergeRule(["id"]))
    assert collect_sorted(target.read()) == STORED_ROWS


def test_merge_key_can_span_all_columns_with_special_characters(table, frame):
    schema = "`a.b` int, `c d` int"
    rule = MergeRule(["a.b", "c d"])
    merge_into(table, frame([(1, 1), (1, 2)], schema), rule)
    assert merge_into(table, frame([(1, 2), (1, None)], schema), rule) == RowCounts(
        1, 1, 0
    )


@pytest.mark.parametrize("after_snapshot", [False, True])
def test_merge_scans_and_rewrites_only_affected_key_ranges(
    spark, tmp_path, after_snapshot
):
    table = LakeTable(spark, str(tmp_path / "a table"))
    rule = MergeRule(["id"])
    initial_df = spark.range(-1, 100_000).selectExpr(
        "nullif(id, -1) AS id", "'old' AS text"
    )
    merge_into(table, initial_df, rule)
    if after_snapshot:
        merge_into(table, initial_df, MergeRule(["id"], full_snapshot=True))
    paths_before = set(table.version().paths)

    source_df = spark.range(99_951, 100_001).selectExpr(
        "id", "'new' AS text", "1 AS extra"
    )
    with track_scanned_rows(spark) as scan_counts:
        assert merge_into(table, source_df, rule) == RowCounts(1, 49, 0)
    assert 50 < max(scan_counts) < 25_000
    assert len(paths_before) > 6 and len(paths_before - set(table.version().paths)) == 1
    assert table.version().row_count == table.read().count() == 100_002
    assert collect_sorted(table.read().where("extra = 1"), "id") == collect_sorted(
        source_df, "id"
    )
    actions = collect_sorted(
        read_last_merge_actions(table).groupBy("merge_action").count()
    )
    assert actions == [("inserted", 1), ("kept", 99_952), ("updated", 49)]


@pytest.mark.parametrize(
    "key",
    [
        ["id - 5000"],
        ["concat('pièce \"', id)"],
        ["id % 2 = 0", "id / 8"],
        ["timestamp_seconds(id * 900)", "binary(string(id))"],
    ],
)
def test_key_ranges_split_as_table_grows_without_duplicating_keys(
    spark, table, monkeypatch, key
):
    monkeypatch.setattr(key_ranges, "FEWEST_KEYS", 1000)
    key_columns = [f"key{i}" for i in range(len(key))]
    expected = {}
    for batch, ids in enumerate(
        [range(3000), range(2500, 12_000), range(0, 13_000, 7)]
    ):
        df = spark.range(ids.start, ids.stop, ids.step).selectExpr(
            *key, "id", str(batch)
        )
        merge_into(table, df.toDF(*key_columns, "id", "batch"), MergeRule(key_columns))
        expected |= dict.fromkeys(ids, batch)
    assert collect_sorted(table.read(), "id", "batch") == sorted(expected.items())
    assert len(table.version().paths) > 6


def test_merge_matches_externally_appended_rows(spark, table):
    merge_into(table, spark.range(5000), MergeRule(["id"]))
    table.append(spark.range(-3, 0))
    assert merge_into(table, spark.range(-4, 0), MergeRule(["id"])) == RowCounts(
        1, 3, 0
    )
    assert table.version().row_count == table.read().count() == 5004


def test_resolve_merge_key_falls_back_to_snake_case_then_id():
    assert resolve_merge_key(["PartKey", "part_key", "id"], "PartKey") == "PartKey"
    assert resolve_merge_key(["part_key", "id"], "PartKey") == "part_key"
    assert resolve_merge_key(["id"], "PartKey") == "id"
    with pytest.raises(ValueError):
        resolve_merge_key(["name"], "PartKey")
