"""SQL implementations of the CDC record history reports."""

from spoolhouse.reports.common_sql import CHANGES, RECORD_ORDER, format_lsn_sql
from spoolhouse.reports.history import ACCOUNTING_VALUES

CDC_RECORD_HISTORY = f"""
WITH committed AS (
    SELECT * FROM {CHANGES} QUALIFY row_number() OVER (
        PARTITION BY capture_instance, RecordId, start_lsn ORDER BY seqval DESC, operation DESC) = 1
), periods AS (
    SELECT *, lead(start_lsn) OVER ({RECORD_ORDER}) AS next_lsn,
           lead(commit_time) OVER ({RECORD_ORDER}) AS valid_to
    FROM committed
)
SELECT capture_instance, RecordId AS record_id, row_number() OVER ({RECORD_ORDER}) AS version_no,
       {format_lsn_sql("start_lsn")} AS from_lsn, {format_lsn_sql("next_lsn")} AS to_lsn, commit_time AS valid_from,
       valid_to, next_lsn IS NULL AS is_current, JobNo AS job_no, DocStatus AS doc_status,
       AmountCents AS amount_cents
FROM periods WHERE operation != 1
"""

CDC_SEQUENCE_FAULTS = f"""
SELECT capture_instance, RecordId AS record_id, {format_lsn_sql("start_lsn")} AS start_lsn,
       {format_lsn_sql("seqval")} AS seqval, operation,
       CASE WHEN operation = 2 AND earlier IN (2, 4) THEN 'double_insert'
            WHEN operation = 4 AND earlier = 1 THEN 'update_after_delete'
            WHEN operation = 1 AND earlier = 1 THEN 'double_delete' END AS fault,
       {format_lsn_sql("earlier_lsn")} AS previous_lsn
FROM (SELECT *, lag(operation) OVER ({RECORD_ORDER}) AS earlier,
             lag(start_lsn) OVER ({RECORD_ORDER}) AS earlier_lsn FROM {CHANGES})
WHERE fault IS NOT NULL
"""

CDC_JOB_COST_TOTALS = f"""
WITH ordered AS (
    SELECT *, lead(commit_time) OVER ({RECORD_ORDER}) AS replaced_at FROM {CHANGES}
), postings AS (
    SELECT capture_instance, JobNo AS job_no, commit_time::DATE AS commit_date,
           coalesce(AmountCents, 0) AS cents
    FROM ordered WHERE operation != 1
    UNION ALL
    SELECT capture_instance, JobNo, replaced_at::DATE, -coalesce(AmountCents, 0)
    FROM ordered WHERE operation != 1 AND replaced_at IS NOT NULL
)
SELECT capture_instance, job_no, commit_date, sum(cents)::BIGINT AS delta_cents,
       CAST(sum(sum(cents)) OVER (PARTITION BY capture_instance, job_no ORDER BY commit_date)
            AS BIGINT) AS running_cents
FROM postings GROUP BY capture_instance, job_no, commit_date
"""

CDC_MONTH_END_BALANCES = f"""
WITH states AS (
    SELECT * FROM (SELECT DISTINCT date_trunc('month', commit_time)::DATE AS month_start
                   FROM cdc_changes)
    JOIN {CHANGES} ON date_trunc('month', commit_time) <= month_start
    QUALIFY row_number() OVER (PARTITION BY month_start, capture_instance, RecordId
                               ORDER BY start_lsn DESC, seqval DESC, operation DESC) = 1
)
SELECT month_start, capture_instance, JobNo AS job_no, count(*) AS record_count,
       sum(coalesce(AmountCents, 0))::BIGINT AS amount_cents
FROM states WHERE operation != 1 GROUP BY ALL
"""

_DIFFERENCES = " UNION ALL ".join(
    f"""SELECT capture_instance, update_mask, '{name}' AS column_name,
               {name} IS DISTINCT FROM lag({name}) OVER ({RECORD_ORDER}) AS changed
        FROM {CHANGES} QUALIFY operation = 4 AND lag(operation) OVER ({RECORD_ORDER}) != 1"""
    for name in ACCOUNTING_VALUES
)

CDC_MASK_AUDIT = f"""
SELECT capture_instance, column_id, column_name, count(*) AS compared_updates,
       count(*) FILTER (flagged AND NOT changed) AS flagged_unchanged,
       count(*) FILTER (changed AND NOT flagged) AS unflagged_changed
FROM (
    SELECT *, coalesce(reverse((unhex('00') || update_mask)::BIT::VARCHAR)[column_id] = '1', false)
                  AS flagged
    FROM ({_DIFFERENCES}) JOIN cdc_columns USING (capture_instance, column_name)
)
GROUP BY ALL
"""
