"""DuckDB SQL equivalents of registry validation, the CDC registry and the timestamp quarantine."""

from spoolhouse.reports.common_sql import DESTINATION, parse_timestamp_sql

REGISTRY_VALIDATE = """
WITH source_columns AS (
    SELECT 'Parts' AS owner, column_name FROM (DESCRIBE src_parts)
    UNION ALL SELECT 'Assemblies', column_name FROM (DESCRIBE src_assemblies)
    UNION ALL SELECT 'Scans', column_name FROM (DESCRIBE src_scans)
), entries AS (
    SELECT *, coalesce(nullif(watermark_column, ''), nullif(incremental_column, '')) AS wanted
    FROM table_registry
), flagged AS (
    SELECT source_table, source_table NOT IN ('Parts', 'Assemblies', 'Scans') AS missing_source,
           coalesce(load_type NOT IN ('overwrite', 'append', 'merge'), true) AS bad_load_type,
           load_type IS NOT DISTINCT FROM 'merge' AND coalesce(incremental_column, '') = ''
               AS missing_merge_key,
           count(*) OVER (PARTITION BY destination_table) > 1 AS shared_destination,
           NOT missing_source AND wanted IS NOT NULL AND column_name IS NULL AS unknown_mark_column,
           column_name AS mark_column
    FROM entries
    LEFT JOIN source_columns ON owner = source_table AND lower(column_name) = lower(wanted)
)
SELECT *, NOT (missing_source OR bad_load_type OR missing_merge_key OR shared_destination
               OR unknown_mark_column) AS is_valid
FROM flagged
"""

CDC_BUILD_REGISTRY = f"""
SELECT source_schema || '.' || source_table AS source_table_name,
       capture_instance AS cdc_table_name,
       (SELECT list(column_name ORDER BY column_id) FROM cdc_columns c
        WHERE c.capture_instance = i.capture_instance) AS source_column_names,
       false AS query_built, source_schema, source_table, supports_net_changes,
       {DESTINATION} AS destination_table
FROM cdc_instances i WHERE NOT is_ms_shipped
"""

TIMESTAMP_TEXT_QUARANTINE = rf"""
SELECT *, CASE WHEN trim(raw_value, ' ') = '' THEN 'blank'
               WHEN regexp_full_match(trim(raw_value, ' '),
                    '\d{{4}}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d{{1,9}})?)?') THEN 'impossible'
               ELSE 'format' END AS reason
FROM (
    SELECT 'src_parts' AS table_name, 'RequiredDT' AS column_name, Id AS id, RequiredDT AS raw_value
    FROM src_parts
    UNION ALL SELECT 'src_assemblies', 'DueDT', Id, DueDT FROM src_assemblies
    UNION ALL SELECT 'src_scans', 'ScannedDT', Id, ScannedDT FROM src_scans
)
WHERE raw_value IS NOT NULL AND {parse_timestamp_sql("raw_value")} IS NULL
"""
