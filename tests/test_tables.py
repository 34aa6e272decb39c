"""Tests for lake tables, catalog tables and scratch folders."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from spoolhouse.sources.files import Folder
from spoolhouse.sources.lake import LakeTable, UnreadableTableError
from spoolhouse.sources.schemas import SchemaConflictError
from spoolhouse.sources.scratch import ScratchFolder, shared_folder
from tests.support import collect_sorted, stopped_at, find_unreferenced_folders


def test_append_matches_columns_by_name_and_adds_new_ones(table, frame):
    table.append(frame([(1, "old")], "Id long, BinCode string"))
    table.append(frame([("new", 2)], "HeatNumber string, ID int"))
    reloaded_df = LakeTable(table.spark, table.path).read()
    assert reloaded_df.schema.toDDL() == "Id BIGINT,BinCode STRING,HeatNumber STRING"
    assert collect_sorted(reloaded_df) == [(1, "old", None), (2, None, "new")]


def test_append_rejects_incompatible_column_type_before_writing(table, frame):
    table.append(frame([(1,)], "id int"))
    with pytest.raises(SchemaConflictError, match="id is stored as int"):
        table.append(frame([("1",)], "id string"))
    assert table.version().number == 1 and not find_unreferenced_folders(table)


def test_empty_append_only_evolves_schema(table, frame):
    table.append(frame([(1,)], "id int"))
    assert table.append(frame([], "id int")) == 0
    assert table.version().number == 1
    table.append(frame([], "id int, extra string"))
    assert collect_sorted(table.read()) == [
        (1, None)
    ] and not find_unreferenced_folders(table)


def test_interrupted_or_failed_write_leaves_table_unchanged(spark, table):
    with stopped_at(Folder, "publish_json"):
        table.append(spark.range(9))
    assert not table.exists()

    table.overwrite(spark.range(2))
    with stopped_at(Folder, "publish_json"):
        table.overwrite(spark.range(9))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.append(spark.range(9).select(F.expr("1 DIV (id - 8) AS id")))
    assert collect_sorted(table.read()) == [(0,), (1,)]


def test_self_overwrite_preserves_reader_snapshot(spark, table):
    table.overwrite(spark.range(2))
    snapshot_df = table.read()
    table.overwrite(snapshot_df.select((F.col("id") + 10).alias("moved")))
    assert collect_sorted(snapshot_df) == [(0,), (1,)]
    assert collect_sorted(table.read()) == [(10,), (11,)]
    assert len(find_unreferenced_folders(table)) == 1


def test_publish_json_does_not_overwrite_existing_version(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    folder.publish_json("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.publish_json("1.json", "second")
    assert folder.read_json("1.json") == "first"


def test_read_appended_returns_only_rows_after_bookmark(spark, table):
    table.append(spark.range(2))
    bookmark = table.version().bookmark
    table.append(spark.range(5, 6))
    assert collect_sorted(table.read_appended(bookmark)) == [(5,)]
    table.overwrite(table.read())
    assert table.read_appended(bookmark) is None


def test_exists_raises_on_unmanaged_files(spark, table):
    spark.range(1).write.parquet(table.path)
    with pytest.raises(UnreadableTableError):
        table.exists()


def test_exists_raises_on_corrupt_version_file(table):
    versions_dir = Path(table.path, "_versions")
    versions_dir.mkdir(parents=True)
    # The JSON is intentionally truncated.
    (versions_dir / "0000000001.json").write_text('{"number": 1, "pa')
    with pytest.raises(UnreadableTableError):
        table.exists()


def test_adopt_references_source_files_without_modifying_them(spark, table, tmp_path):
    source_dir = tmp_path / "plain table"
    spark.range(3).write.parquet(str(source_dir))
    original_contents = {file: file.read_bytes() for file in source_dir.iterdir()}

    table.adopt(str(source_dir))
    table.append(spark.range(3, 4))
    assert table.version().row_count == table.read().count() == 4
    table.overwrite(table.read().where("id > 2"))
    assert {
        file: file.read_bytes() for file in source_dir.iterdir()
    } == original_contents
    with pytest.raises(FileExistsError):
        table.adopt(str(source_dir))


def test_adopt_rejects_partitioned_folder(spark, table, tmp_path):
    spark.range(2).withColumn("day", F.lit(1)).write.parquet(
        f"{tmp_path}/days", partitionBy="day"
    )
    with pytest.raises(ValueError, match="folder names"):
        table.adopt(f"{tmp_path}/days")


@pytest.mark.parametrize("name", ["..", "a/b", ""])
def test_folder_child_rejects_path_traversal(spark, tmp_path, name):
    with pytest.raises(ValueError):
        Folder(spark, tmp_path).child(name)


def test_scratch_is_created_in_shared_folder_and_removed_on_exit(spark):
    with ScratchFolder(spark, "test") as scratch:
        assert scratch.store(spark.range(3)).count() == 3
        assert scratch.path.startswith(shared_folder(spark))
    assert not Folder(spark, shared_folder(spark)).has(scratch.name)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert shared_folder(session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
