"""Tests for loading curated tables from landing tables, and for maintenance of both."""

import pytest
from spoolhouse.plans.registry import MERGE, RegistryEntry
from spoolhouse.plans.upkeep import compact_landing, undo_last_load

SOURCE_COLUMNS = """
    Id int, RowVersion int, OutsideDiameter double, PartMaterialThickness double,
    MaterialGroup string
"""
PARTS_ENTRY = RegistryEntry("Parts", "parts", MERGE, ("Id",), mark_column="RowVersion")


def make_part(part_id: int | None, version: int) -> tuple:
    return part_id, version, 2.375, 0.15, " Carbon Steel "


def test_each_undo_rolls_back_one_load(spark, table):
    def undo_and_count() -> int:
        undo_last_load(table, version="id")
        return table.version().row_count

    for row_count in (1, 2, 3):
        table.overwrite(spark.range(row_count))
    assert undo_and_count() == 2
    table.overwrite(spark.range(4))
    assert [undo_and_count(), undo_and_count()] == [2, 1]
    with pytest.raises(ValueError):
        undo_and_count()
