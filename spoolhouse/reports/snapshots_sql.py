"""Reconciliation of the CDC log against snapshots in plain SQL."""

from spoolhouse.reports.common_sql import format_lsn_sql
from spoolhouse.reports.history import ACCOUNTING_VALUES

_CAPTURED_COLUMNS_SUBQUERY = (
    "FROM cdc_columns k WHERE k.capture_instance = r.capture_instance"
)
_COLUMN_DIFFS = ", ".join(f"""IF(r.{name} IS DISTINCT FROM l.{name}
           AND (NOT EXISTS ({_CAPTURED_COLUMNS_SUBQUERY}) OR EXISTS ({_CAPTURED_COLUMNS_SUBQUERY} AND column_name = '{name}')),
           '{name}', NULL)""" for name in ACCOUNTING_VALUES)

CDC_SNAPSHOT_RECONCILE = f"""
WITH periods AS (
    SELECT *, lead(from_lsn) OVER (PARTITION BY capture_instance ORDER BY from_lsn) AS to_lsn
    FROM (SELECT DISTINCT capture_instance, snapshot_lsn AS from_lsn FROM cdc_snapshots)
    QUALIFY to_lsn IS NOT NULL
), copied AS (
    FROM cdc_snapshots JOIN periods USING (capture_instance)
), rolled AS (
    FROM (FROM copied WHERE snapshot_lsn = from_lsn UNION ALL BY NAME
          FROM cdc_changes JOIN periods USING (capture_instance)
          WHERE start_lsn > from_lsn AND start_lsn <= to_lsn)
    QUALIFY operation IS DISTINCT FROM 1 AND row_number() OVER (
        PARTITION BY capture_instance, to_lsn, RecordId
        ORDER BY start_lsn DESC NULLS LAST, seqval DESC, operation DESC) = 1
), compared AS (
    SELECT capture_instance, from_lsn, to_lsn, RecordId,
           CASE WHEN r.RecordId IS NULL THEN 'missing' WHEN l.RecordId IS NULL THEN 'extra'
                ELSE 'different' END AS finding, [{_COLUMN_DIFFS}] AS names
    FROM rolled r FULL JOIN (FROM copied WHERE snapshot_lsn = to_lsn) l
         USING (capture_instance, from_lsn, to_lsn, RecordId)
)
SELECT capture_instance, {format_lsn_sql("from_lsn")} AS from_lsn, {format_lsn_sql("to_lsn")} AS to_lsn,
       RecordId AS record_id, finding,
       IF(finding = 'different', list_filter(names, lambda name: name IS NOT NULL), NULL)
           AS differing_columns
FROM compared WHERE finding != 'different' OR list_count(names) > 0
"""
