"""Shared SQL fragments (DuckDB dialect) for the report queries."""

SIZES = r"""
    SELECT od_in, CASE WHEN regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                       THEN try_cast(bare AS FLOAT) END AS nps_numeric
    FROM (SELECT od_in,
                 regexp_replace(replace(nps, '"', ''), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS bare
          FROM nps_sizes)
"""

CHANGES = "(SELECT DISTINCT * FROM cdc_changes)"

RECORD_ORDER = (
    "PARTITION BY capture_instance, RecordId ORDER BY start_lsn, seqval, operation"
)

RECORD_ORDER_REVERSED = "PARTITION BY capture_instance, RecordId ORDER BY start_lsn DESC, seqval DESC, operation DESC"

DESTINATION = "lower('dbo.' || source_schema || '_' || source_table || '__changes')"

WATERMARK_LSNS = """(
    SELECT DISTINCT cdc_table_name, unhex(substr(last_end_lsn_hex, 3)) AS mark
    FROM cdc_watermarks WHERE regexp_full_match(lower(last_end_lsn_hex), '0x[0-9a-f]{20}')
)"""

INSTANCES_WITH_WATERMARKS = f"""(
    SELECT i.*, (SELECT max(mark) FROM {WATERMARK_LSNS}
                 WHERE cdc_table_name = i.capture_instance) AS mark
    FROM cdc_instances i WHERE NOT is_ms_shipped
)"""

PENDING_CHANGES = f"""(
    SELECT c.*, i.source_schema, i.source_table, i.supports_net_changes
    FROM {CHANGES} c JOIN {INSTANCES_WITH_WATERMARKS} i USING (capture_instance)
    WHERE CASE WHEN mark IS NULL THEN c.start_lsn >= i.start_lsn ELSE c.start_lsn > mark END
)"""

STOP_WORDS = "['export', 'dhv', 'duct', 'ut', 'psych', 'dmp', 'dpl', 'dwv']"

# Each distinct name (s0) with the result of each cleaning step (s1 to s6).
# A token is either a word or the separator between two words.
CLEANED_NAMES = rf"""(
    SELECT *, trim(regexp_replace(s5, '[\s\x0B]+', ' ', 'g'), ' ') AS s6 FROM (
    SELECT * EXCLUDE (t), coalesce(array_to_string(list_filter(t, lambda w, i: NOT coalesce(
        (i > 2 AND regexp_full_match(t[i - 1], '[\s\x0B]+') AND lower(w) = lower(t[i - 2])
               AND regexp_full_match(w || t[i - 2], '[A-Za-z0-9]+'))
        OR (i > 1 AND regexp_full_match(w, '[\s\x0B]+') AND lower(t[i - 1]) = lower(t[i + 1])
                  AND regexp_full_match(t[i - 1] || t[i + 1], '[A-Za-z0-9]+')), false)), ''), '')
        AS s5 FROM (
    SELECT *, regexp_extract_all(s4, '[\pL\p{{Nd}}]+|[^\pL\p{{Nd}}]+') AS t FROM (
    SELECT *, regexp_replace(s3, '^[Xx][Xx]+[\s\x0B]*', '') AS s4 FROM (
    SELECT *, regexp_replace(s2, '^[^A-Za-z]+', '') AS s3 FROM (
    SELECT *, coalesce(array_to_string(list_filter(
        regexp_extract_all(s1, '[\pL\p{{Nd}}]+|[^\pL\p{{Nd}}]+'),
        lambda w: NOT list_contains({STOP_WORDS}, lower(w))), ''), '') AS s2 FROM (
    SELECT DISTINCT part_model_name AS s0, regexp_replace(part_model_name, '[-_]+', ' ', 'g') AS s1
    FROM part_names WHERE part_model_name IS NOT NULL))))))
)"""


def format_lsn_sql(lsn_expr: str) -> str:
    """Return SQL that formats a log sequence number (LSN) as a hex string."""
    return f"'0x' || lower(hex({lsn_expr}))"


def parse_timestamp_sql(text_expr: str) -> str:
    """Return SQL that parses a string as a timestamp, yielding null if it is invalid."""
    pattern = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?)?"
    trimmed = f"trim({text_expr}, ' ')"
    return (
        f"CASE WHEN regexp_full_match({trimmed}, '{pattern}') AND {trimmed} NOT LIKE '0000%' "
        f"THEN try_cast({trimmed} AS TIMESTAMP) END"
    )


def words(name_expr: str) -> str:
    """Return SQL for a name's sorted, distinct lowercase words, without numbers or stop words."""
    return rf"""list_sort(list_distinct(list_filter(
        regexp_extract_all(lower({name_expr}), '[\pL\p{{Nd}}]+'),
        lambda w: regexp_matches(w, '[^0-9]') AND NOT list_contains({STOP_WORDS}, w))))"""


def latest_records_sql(landing: str = "raw_parts") -> str:
    """Return a subquery that selects the latest record for each non-null Id."""
    return f"""(
        SELECT * FROM {landing} WHERE Id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY Id ORDER BY RowVersion DESC, ingested_at DESC) = 1
    )"""


MATERIAL_FACTOR = """CAST(CASE WHEN contains(upper(MaterialGroup), 'CARBON STEEL') THEN 1
    WHEN contains(upper(MaterialGroup), 'STAINLESS STEEL') THEN 2 END AS DOUBLE)"""


def enriched_parts_sql(parts_table: str = "src_parts") -> str:
    """Return a subquery that enriches parts with size, wall and material factors and ``fdi``."""
    return f"""(
        SELECT *, CAST(nps_numeric * part_wall_factor * material_factor AS FLOAT) AS fdi
        FROM (
            SELECT p.*,
                   (SELECT min(nps_numeric) FROM ({SIZES}) WHERE od_in = p.OutsideDiameter)
                       AS nps_numeric,
                   (SELECT min(wall_factor) FROM wall_factors
                    WHERE p.PartMaterialThickness BETWEEN wall_min_in AND wall_max_in)
                       AS part_wall_factor,
                   {MATERIAL_FACTOR} AS material_factor
            FROM {parts_table} p)
    )"""
