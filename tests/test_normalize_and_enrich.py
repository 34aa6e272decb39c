"""Tests for table normalization and for enriching parts with lookup factors."""

from datetime import datetime

import pytest

from spoolhouse.operators.enrich import FDI, FactorLookups
from spoolhouse.operators.normalize import normalize
from spoolhouse.sources.schemas import SchemaConflictError
from tests.support import get_physical_plan, collect_sorted

PARTS_SCHEMA = "id int, outside_diameter double, part_material_thickness double, material_group string"


def test_normalize_trims_parses_and_renames_columns_based_on_schema(frame):
    modified_at = datetime(2025, 3, 9, 2, 30)
    raw_df = frame(
        [(" a ", " 2025-01-02 ", modified_at, 7), ("\tb ", "TBD", None, None)],
        "`Ship.To` string, DueDT string, ModifiedDt timestamp_ntz, CountDt int",
    )
    normalized_df = normalize(raw_df)
    assert normalized_df.columns == ["ship._to", "due_dt", "modified_dt", "count_dt"]
    assert collect_sorted(normalized_df) == [
        ("\tb ", None, None, None),
        ("a", datetime(2025, 1, 2), modified_at, 7),
    ]


def test_normalize_rejects_column_name_collisions(frame):
    with pytest.raises(SchemaConflictError, match="part_id"):
        normalize(frame([(1, 2)], "PartId int, part_id int"))


def test_enrich_uses_minimum_match_without_duplicating_parts(frame, lookups):
    parts = [(1, 4.5, 0.2, "Stainless Steel"), (2, 2.375, 0.3, "carbon steel")]
    enriched_df = lookups.enrich(frame([*parts, (3, 9.0, None, None)], PARTS_SCHEMA))
    assert enriched_df.columns[4:] == [
        "nps_numeric",
        "part_wall_factor",
        "material_factor",
        FDI,
    ]
    assert collect_sorted(enriched_df, "id", FDI) == [(1, 8.0), (2, 3.0), (3, None)]
    assert "Exchange" not in get_physical_plan(enriched_df)


def test_every_match_returns_all_size_and_band_combinations(frame, lookups):
    parts_df = frame(
        [(1, 4.5, 0.2, "Carbon Steel"), (2, None, 0.5, "Carbon Steel")], PARTS_SCHEMA
    )
    expected = [(1, 4.0), (1, 5.0), (1, 6.0), (1, 7.5), (2, None)]
    assert collect_sorted(lookups.every_match(parts_df), "id", FDI) == expected


def test_enrichment_is_skipped_and_logged_when_columns_are_missing(
    frame, lookups, caplog
):
    parts_df = frame([(1, 4.5)], "id int, outside_diameter double")
    assert lookups.enrich(parts_df) is parts_df
    assert lookups.every_match(parts_df) is parts_df
    assert "part_material_thickness, material_group" in caplog.text


def test_ambiguous_lookups_are_reported(lookups):
    assert lookups.ambiguities == [
        "diameter 4.5 has several nominal sizes",
        "wall bands overlap from 0.2 to 0.2",
    ]


def test_detects_ambiguities_in_large_lookups_and_null_factor_bands(frame):
    sizes = [(float(i), str(i)) for i in range(500)] * 2 + [(7.0, "8")]
    bands = [(i, i + 0.5, 1.0) for i in range(1, 500)] * 2
    bands += [(0.1, 0.3, 1.0), (0.2, 0.4, None)]
    lookups = FactorLookups(
        frame(sizes, "od_in double, nps string"),
        frame(bands, "wall_min_in double, wall_max_in double, wall_factor double"),
    )
    assert lookups.ambiguities == [
        "diameter 7.0 has several nominal sizes",
        "wall bands overlap from 0.2 to 0.3",
    ]
