"""The data quality checks in plain SQL."""

# Maps each column of the parts landing table to whether it is a text column.
_LANDED_COLUMNS = {
    "Id": False,
    "ProjectId": False,
    "ModelId": False,
    "AssemblyId": False,
    "CADPartType": True,
    "Description": True,
    "MaterialGroup": True,
    "OutsideDiameter": False,
    "PartMaterialThickness": False,
    "RequiredDT": True,
    "ModifiedDt": False,
    "RowVersion": False,
    "BinCode": True,
    "ingested_at": False,
}

_TEXT_METRICS = """count(*) FILTER (trim(v, ' ') = '') AS blank_count,
       count(*) FILTER (v LIKE ' %' OR v LIKE '% ') AS padded_count,
       max(length(v))::INTEGER AS max_length"""

_NULL_TEXT_METRICS = "NULL::BIGINT AS blank_count, NULL::BIGINT AS padded_count, NULL::INTEGER AS max_length"

COLUMN_PROFILE = "UNION ALL".join(f"""
SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count(v) AS null_count,
       count(DISTINCT v) AS distinct_count, {_TEXT_METRICS if is_text else _NULL_TEXT_METRICS}
FROM (SELECT {name} AS v FROM raw_parts)
""" for name, is_text in _LANDED_COLUMNS.items())

SNAKE_CASE_COLUMN_MAP = """
SELECT *, count(*) OVER (PARTITION BY capture_instance, snake_name) > 1 AS collides,
       ends_with(snake_name, '_dt') AS is_time_column
FROM (
    SELECT capture_instance, column_id, column_name, lower(array_to_string(list_transform(
        string_split(column_name, ''), lambda c, i: CASE WHEN i > 1 AND regexp_matches(
            column_name[i - 1:i + 1], '(?s)^([a-z0-9][A-Z]|.[A-Z][a-z])') THEN '_' || c ELSE c END
    ), '')) AS snake_name
    FROM cdc_columns
)
"""

BROKEN_REFERENCES = """
SELECT 'scan_part' AS link_name, Id AS child_id, PartId AS missing_id,
       EXISTS (FROM raw_parts r WHERE r.Id = s.PartId) AS once_landed
FROM src_scans s WHERE PartId IS NOT NULL AND PartId NOT IN (SELECT Id FROM src_parts)
UNION ALL
SELECT 'part_assembly', Id, AssemblyId, false
FROM src_parts WHERE AssemblyId IS NOT NULL AND AssemblyId NOT IN (SELECT Id FROM src_assemblies)
UNION ALL
SELECT 'assembly_parent', Id, ParentId, false
FROM src_assemblies WHERE ParentId IS NOT NULL AND ParentId NOT IN (SELECT Id FROM src_assemblies)
"""
