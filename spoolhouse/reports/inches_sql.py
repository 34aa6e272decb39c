"""SQL implementations of the factored diameter inches (FDI) reports."""

from spoolhouse.reports.common_sql import (
    CLEANED_NAMES,
    enriched_parts_sql,
    latest_records_sql,
)

FACTORED_DIAMETER_ROLLUP = f"""
SELECT CASE grouping(ProjectId, ModelId) WHEN 0 THEN 'model' WHEN 1 THEN 'project'
            ELSE 'total' END AS grain,
       ProjectId AS project_id, ModelId AS model_id, count(*) AS part_count,
       count(fdi) AS enriched_count, sum(fdi) AS total_fdi
FROM {enriched_parts_sql(latest_records_sql())} GROUP BY ROLLUP (ProjectId, ModelId)
"""

MODEL_INCHES_BY_BATCH = f"""
WITH states AS (
    SELECT b.ingested_at, p.Id, p.ModelId, p.fdi
    FROM (SELECT DISTINCT ingested_at FROM raw_parts) b
    JOIN {enriched_parts_sql("raw_parts")} p ON p.ingested_at <= b.ingested_at AND p.Id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY b.ingested_at, p.Id ORDER BY p.RowVersion DESC, p.ingested_at DESC) = 1
)
SELECT ingested_at, ModelId AS model_id, count(Id) AS part_count, sum(fdi) AS total_fdi
FROM (SELECT DISTINCT ingested_at, ModelId FROM raw_parts WHERE ModelId IS NOT NULL)
LEFT JOIN states USING (ingested_at, ModelId)
GROUP BY ALL
"""

_WELDS = "(SELECT * FROM src_scans WHERE lower(trim(TrackingStatus, ' ')) = 'welded')"

WEEKLY_WELDED_INCHES = f"""
SELECT CAST(date_trunc('week', CommittedDt) AS DATE) AS week_start,
       trim(StationName, ' ') AS station_name, count(*) AS part_count, sum(fdi) AS total_fdi
FROM (SELECT * FROM {_WELDS}
      QUALIFY row_number() OVER (PARTITION BY PartId ORDER BY CommittedDt, Id) = 1) s
JOIN {enriched_parts_sql()} p ON p.Id = s.PartId
GROUP BY ALL
"""

WELD_MINUTES_FIT = f"""
SELECT trim(StationName, ' ') AS station_name, count(*) AS sample_count,
       CASE WHEN count(DISTINCT fdi) > 1 THEN regr_intercept(LaborMinutes, fdi) END
           AS setup_minutes,
       CASE WHEN count(DISTINCT fdi) > 1 THEN regr_slope(LaborMinutes, fdi) END AS minutes_per_fdi
FROM {_WELDS} s JOIN {enriched_parts_sql()} p ON p.Id = s.PartId
WHERE LaborMinutes > 0 AND fdi IS NOT NULL
GROUP BY 1
"""

ASSEMBLY_INCHES_ROLLUP = f"""
WITH RECURSIVE placed AS (
    SELECT Id, [Id] AS path FROM src_assemblies a
    WHERE NOT EXISTS (FROM src_assemblies parent WHERE parent.Id = a.ParentId)
    UNION ALL
    SELECT a.Id, list_append(path, a.Id) FROM src_assemblies a JOIN placed ON a.ParentId = placed.Id
), totals AS (
    SELECT above AS Id, count(p.Id) AS part_count, sum(fdi) AS total_fdi
    FROM (SELECT Id AS below, unnest(path) AS above FROM placed)
    LEFT JOIN {enriched_parts_sql()} p ON p.AssemblyId = below
    GROUP BY above
)
SELECT Id AS assembly_id, path[1] AS root_id, CAST(len(path) - 1 AS INTEGER) AS depth,
       part_count, total_fdi
FROM src_assemblies LEFT JOIN placed USING (Id) LEFT JOIN totals USING (Id)
"""

INCHES_BY_CLEANED_NAME = f"""
SELECT name_key, count(*) AS part_count, sum(fdi) AS total_fdi
FROM {enriched_parts_sql()} LEFT JOIN (
    SELECT part_id AS Id, min(nullif(lower(s6), '')) AS name_key
    FROM part_names JOIN {CLEANED_NAMES} ON s0 = part_model_name GROUP BY part_id
) USING (Id)
GROUP BY name_key
"""
