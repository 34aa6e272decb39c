"""SQL implementations of the change data capture (CDC) reports."""

from spoolhouse.reports.common_sql import (
    CHANGES,
    DESTINATION,
    WATERMARK_LSNS,
    INSTANCES_WITH_WATERMARKS,
    PENDING_CHANGES,
    RECORD_ORDER,
    RECORD_ORDER_REVERSED,
    format_lsn_sql,
)

CDC_LSN_WINDOWS = f"""
SELECT capture_instance AS cdc_table_name, {format_lsn_sql("coalesce(mark, start_lsn)")} AS from_lsn,
       (SELECT {format_lsn_sql("max(start_lsn)")} FROM cdc_changes) AS to_lsn,
       CASE WHEN from_lsn IS NULL OR NOT EXISTS (FROM cdc_changes) THEN 'skipped'
            WHEN mark IS NULL THEN 'first_load' WHEN mark < start_lsn THEN 'gap'
            ELSE 'resume' END AS status,
       coalesce(pending, 0) AS pending_rows, oldest_pending
FROM {INSTANCES_WITH_WATERMARKS} LEFT JOIN (
    SELECT capture_instance, count(*) AS pending, min(commit_time) AS oldest_pending
    FROM {PENDING_CHANGES} GROUP BY ALL
) USING (capture_instance)
"""

CDC_NET_CHANGES = f"""
SELECT capture_instance, RecordId AS record_id,
       CASE WHEN opening = 2 THEN 2 WHEN operation = 1 THEN 1 ELSE 4 END AS net_operation,
       change_count, JobNo AS job_no, AmountCents AS amount_cents
FROM (
    SELECT *, first_value(operation) OVER ({RECORD_ORDER}) AS opening,
           row_number() OVER ({RECORD_ORDER}) AS change_count
    FROM {PENDING_CHANGES} WHERE supports_net_changes
    QUALIFY row_number() OVER ({RECORD_ORDER_REVERSED}) = 1
)
WHERE opening != 2 OR operation != 1
"""

CDC_WINDOW_AUDIT = f"""
SELECT cdc_table_name, {format_lsn_sql("low")} AS from_lsn, {format_lsn_sql("mark")} AS to_lsn,
       count(start_lsn) AS change_count, count(*) FILTER (start_lsn = mark) AS boundary_count
FROM (SELECT *, lag(mark) OVER (PARTITION BY cdc_table_name ORDER BY mark) AS low
      FROM {WATERMARK_LSNS})
LEFT JOIN {CHANGES} ON capture_instance = cdc_table_name
    AND start_lsn <= mark AND start_lsn > coalesce(low, ''::BLOB)
GROUP BY cdc_table_name, low, mark
"""

CDC_BACKFILL_PLAN = f"""
SELECT capture_instance, window_no, {format_lsn_sql("min(start_lsn)")} AS from_lsn,
       {format_lsn_sql("max(start_lsn)")} AS to_lsn, count(DISTINCT start_lsn) AS transaction_count,
       count(*) AS change_count
FROM (
    SELECT *, CAST(16 * (rank() OVER (PARTITION BY capture_instance ORDER BY start_lsn) - 1)
                   // count(*) OVER (PARTITION BY capture_instance) + 1 AS INTEGER) AS window_no
    FROM {CHANGES}
)
GROUP BY capture_instance, window_no
"""

CDC_INSTANCE_CUTOVER = f"""
SELECT destination_table, capture_instance AS cdc_table_name, {format_lsn_sql("c.start_lsn")} AS start_lsn,
       {format_lsn_sql("seqval")} AS seqval, operation, RecordId AS record_id,
       AmountCents AS amount_cents, Memo AS memo
FROM {CHANGES} c JOIN (
    SELECT capture_instance, {DESTINATION} AS destination_table, start_lsn AS low,
           lead(start_lsn) OVER (PARTITION BY {DESTINATION} ORDER BY start_lsn, capture_instance)
               AS high
    FROM cdc_instances WHERE NOT is_ms_shipped AND start_lsn IS NOT NULL
) USING (capture_instance)
WHERE c.start_lsn >= low AND coalesce(c.start_lsn < high, true)
"""

CDC_TRANSACTION_SUMMARY = f"""
SELECT {format_lsn_sql("c.start_lsn")} AS start_lsn, max(commit_time) AS commit_time,
       count(DISTINCT capture_instance) AS instance_count,
       count(DISTINCT (capture_instance, RecordId)) AS record_count,
       count(*) FILTER (operation = 2) AS insert_count,
       count(*) FILTER (operation = 4) AS update_count,
       count(*) FILTER (operation = 1) AS delete_count
FROM {CHANGES} c GROUP BY c.start_lsn
"""

CDC_CHANGED_COLUMNS = f"""
SELECT capture_instance, column_id, column_name, count(operation) AS update_count,
       count(*) FILTER (touched) AS touched_count,
       count(DISTINCT RecordId) FILTER (touched) AS record_count
FROM (
    SELECT *, column_id > 0 AND substr(reverse(array_to_string(list_transform(
        string_split(hex(update_mask), ''),
        lambda digit: lpad(bin(try_cast('0x' || digit AS INTEGER)), 4, '0')
    ), '')), column_id, 1) = '1' AS touched
    FROM cdc_columns LEFT JOIN (FROM {CHANGES} WHERE operation = 4) USING (capture_instance)
)
GROUP BY ALL
"""

CDC_CUTOVER_CHECK = f"""
WITH pairs AS (
    SELECT {DESTINATION} AS destination_table, capture_instance AS old_instance,
           lead(capture_instance) OVER turns AS new_instance, lead(start_lsn) OVER turns AS cutover
    FROM cdc_instances WHERE NOT is_ms_shipped AND start_lsn IS NOT NULL
    WINDOW turns AS (PARTITION BY {DESTINATION} ORDER BY start_lsn, capture_instance)
    QUALIFY new_instance IS NOT NULL
), recorded AS (
    SELECT old_instance, list(DISTINCT capture_instance) AS recorders
    FROM cdc_changes JOIN pairs
        ON capture_instance IN (old_instance, new_instance) AND start_lsn >= cutover
    GROUP BY old_instance, start_lsn, seqval, operation, RecordId
)
SELECT destination_table, old_instance, new_instance,
       count(*) FILTER (len(recorders) = 2) AS shared_count,
       count(*) FILTER (recorders = [old_instance]) AS old_only_count,
       count(*) FILTER (recorders = [new_instance]) AS new_only_count
FROM pairs LEFT JOIN recorded USING (old_instance) GROUP BY ALL
"""
