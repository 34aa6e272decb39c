"""The landing reports in plain SQL."""

from spoolhouse.reports.common_sql import latest_records_sql

LATEST_PART_VERSIONS = f"""
SELECT Id AS id, RowVersion AS row_version, ModelId AS model_id, Description AS description,
       ModifiedDt AS modified_dt, ingested_at, landed_rows, version_count
FROM {latest_records_sql()}
JOIN (SELECT Id, count(*) AS landed_rows, count(DISTINCT RowVersion) AS version_count
      FROM raw_parts GROUP BY Id) USING (Id)
"""

LANDING_BATCH_AUDIT = """
WITH batches AS (
    SELECT ingested_at,
           (SELECT max(ModifiedDt) FROM raw_parts r WHERE r.ingested_at < b.ingested_at)
               AS mark_before,
           (SELECT max(ModifiedDt) FROM raw_parts r WHERE r.ingested_at <= b.ingested_at)
               AS mark_after
    FROM (SELECT DISTINCT ingested_at FROM raw_parts) b
), landed AS (
    SELECT *, min(ingested_at) OVER (PARTITION BY RowVersion) AS first_batch FROM raw_parts
)
SELECT ingested_at, count(*) AS landed_rows, count(*) - count(Id) AS null_id_rows,
       count(*) - count(DISTINCT RowVersion) AS doubled_rows,
       count(*) FILTER (first_batch < ingested_at) AS replayed_rows,
       count(*) FILTER (ModifiedDt <= mark_before) AS late_rows, mark_before, mark_after
FROM landed JOIN batches USING (ingested_at)
GROUP BY ALL
"""

MERGE_METRICS_BY_BATCH = """
WITH offers AS (
    SELECT ingested_at, max(RowVersion) AS offered,
           lag(max(RowVersion)) OVER (PARTITION BY Id ORDER BY ingested_at) AS replaced
    FROM raw_parts WHERE Id IS NOT NULL GROUP BY Id, ingested_at
), batches AS (
    SELECT ingested_at, landed_rows,
           without_id + count(offered) - count(replaced) AS inserted_rows,
           count(replaced) AS updated_rows, count(*) FILTER (offered < replaced) AS regressed_rows
    FROM (SELECT ingested_at, count(*) AS landed_rows, count(*) - count(Id) AS without_id
          FROM raw_parts GROUP BY ALL)
    LEFT JOIN offers USING (ingested_at)
    GROUP BY ingested_at, landed_rows, without_id
)
SELECT *, CAST(sum(inserted_rows) OVER (ORDER BY ingested_at) AS BIGINT) AS table_rows FROM batches
"""

SOURCE_LANDING_RECONCILE = """
WITH sides AS (
    SELECT Id AS id, RowVersion AS source_version, landed_version, ModifiedDt,
           (SELECT max(ModifiedDt) FROM raw_parts) AS mark
    FROM src_parts
    FULL JOIN (SELECT Id, max(RowVersion) AS landed_version FROM raw_parts
               WHERE Id IS NOT NULL GROUP BY Id) USING (Id)
)
SELECT id, source_version, landed_version,
       CASE WHEN landed_version IS NULL THEN 'missing' WHEN source_version IS NULL THEN 'orphan'
            WHEN source_version > landed_version THEN 'stale'
            WHEN source_version < landed_version THEN 'ahead' ELSE 'current' END AS status,
       source_version IS NOT NULL AND (mark IS NULL OR coalesce(ModifiedDt > mark, false))
           AS next_run_fetches
FROM sides
"""

_COMPARED = {
    "ProjectId": "{}",
    "ModelId": "{}",
    "AssemblyId": "{}",
    "CADPartType": "trim({}, ' ')",
    "Description": "trim({}, ' ')",
    "MaterialGroup": "trim({}, ' ')",
    "OutsideDiameter": "{}",
    "PartMaterialThickness": "{}",
    "RequiredDT": "trim({}, ' ')",
}

SNAPSHOT_COLUMN_CHANGES = f"WITH landed AS {latest_records_sql()}" + "UNION ALL".join(
    f"""
SELECT Id AS id, '{name}' AS column_name,
       CASE WHEN o.{name} IS NULL THEN 'set' WHEN n.{name} IS NULL THEN 'cleared'
            ELSE 'changed' END AS change_kind
FROM landed o JOIN src_parts n USING (Id)
WHERE {template.format("o." + name)} IS DISTINCT FROM {template.format("n." + name)}
""" for name, template in _COMPARED.items()
)

PART_VERSION_HISTORY = """
WITH versions AS (
    SELECT Id AS id, RowVersion, ModifiedDt, OutsideDiameter AS outside_diameter,
           PartMaterialThickness AS part_material_thickness,
           trim(MaterialGroup, ' ') AS material_group
    FROM raw_parts WHERE Id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY Id, RowVersion ORDER BY ingested_at) = 1
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY RowVersion) - row_number() OVER (
        PARTITION BY id, outside_diameter, part_material_thickness, material_group
        ORDER BY RowVersion) AS island
    FROM versions
)
SELECT id, min(RowVersion) AS from_version,
       lead(min(RowVersion)) OVER (PARTITION BY id ORDER BY min(RowVersion)) AS to_version,
       first(ModifiedDt ORDER BY RowVersion) AS modified_dt,
       outside_diameter, part_material_thickness, material_group, count(*) AS version_count
FROM islands
GROUP BY id, island, outside_diameter, part_material_thickness, material_group
"""

SCANS_WITH_PART_VERSION = """
SELECT s.Id AS scan_id, s.PartId AS part_id, p.RowVersion AS row_version, p.ModelId AS model_id,
       p.OutsideDiameter AS outside_diameter, p.MaterialGroup AS material_group
FROM src_scans s ASOF LEFT JOIN (
    SELECT * FROM raw_parts WHERE Id IS NOT NULL AND ModifiedDt IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY Id, ModifiedDt ORDER BY RowVersion DESC, ingested_at DESC) = 1
) p ON p.Id = s.PartId AND p.ModifiedDt <= s.CommittedDt
"""

LOOKBACK_COVERAGE = """
WITH passed_over AS (
    SELECT ceil(coalesce(epoch_us(mark) - epoch_us(ModifiedDt), 0) / 86400e6)::BIGINT AS days,
           NOT EXISTS (FROM raw_parts r WHERE r.Id = p.Id AND r.RowVersion = p.RowVersion) AS lost
    FROM src_parts p, (SELECT max(ModifiedDt) AS mark FROM raw_parts)
    WHERE coalesce(ModifiedDt, mark) <= mark
)
SELECT lookback_days, count(*) FILTER (days <= lookback_days) AS reread_rows,
       count(*) FILTER (lost AND days <= lookback_days) AS recovered_rows,
       count(*) FILTER (lost AND days > lookback_days) AS still_lost_rows
FROM (SELECT DISTINCT days AS lookback_days FROM passed_over), passed_over
GROUP BY ALL
"""
