"""The name reports in plain SQL, written for clarity rather than performance."""

from spoolhouse.reports.common_sql import CLEANED_NAMES, words

_CLEANED_ROWS = (
    f"(SELECT * FROM part_names JOIN {CLEANED_NAMES} ON s0 = part_model_name)"
)

NAME_RULE_IMPACT = f"WITH cleaned AS MATERIALIZED {_CLEANED_ROWS}" + "UNION ALL".join(
    f"""
SELECT {step} AS step_no, count(*) FILTER (s{step} != s{step - 1}) AS changed_rows,
       count(*) FILTER (s{step} = '' AND s{step - 1} != '') AS emptied_rows,
       count(DISTINCT s{step}) AS distinct_names
FROM cleaned
""" for step in range(1, 7)
)

NAME_VARIANT_GROUPS = f"""
SELECT lower(s6) AS name_key, count(*) AS row_count, count(DISTINCT s0) AS spelling_count,
       count(DISTINCT model_id) AS model_count, first(s0 ORDER BY uses DESC, s0) AS top_spelling
FROM (SELECT *, count(*) OVER (PARTITION BY s0) AS uses FROM {_CLEANED_ROWS})
WHERE s6 != ''
GROUP BY 1
"""

STOP_WORD_CANDIDATES = f"""
SELECT CAST(row_number() OVER (ORDER BY model_count DESC, row_count DESC, word) AS INTEGER)
           AS word_rank, *
FROM (
    SELECT word, count(DISTINCT model_id) AS model_count, count(*) AS row_count
    FROM (SELECT model_id, unnest({words("part_model_name")}) AS word FROM part_names)
    GROUP BY word
)
QUALIFY word_rank <= 100
"""

NAME_TYPO_CLUSTERS = f"""
WITH RECURSIVE keys AS MATERIALIZED (
    SELECT DISTINCT lower(s6) AS name_key FROM {CLEANED_NAMES} WHERE s6 != ''
), shortened AS MATERIALIZED (
    SELECT name_key, place, left(name_key, place - 1) || substr(name_key, place + 1) AS rest
    FROM (SELECT name_key, unnest(generate_series(1, length(name_key))) AS place FROM keys)
), links AS MATERIALIZED (
    SELECT x.name_key AS a, y.name_key AS b FROM shortened x JOIN shortened y USING (place, rest)
    UNION SELECT name_key, rest FROM shortened WHERE rest IN (FROM keys)
    UNION SELECT rest, name_key FROM shortened WHERE rest IN (FROM keys)
), reached AS (
    SELECT name_key, name_key AS other FROM keys
    UNION SELECT name_key, b FROM reached JOIN links ON a = other
)
SELECT name_key, min(other) AS cluster_key, count(*) AS cluster_size FROM reached GROUP BY name_key
"""

SIMILAR_NAME_PAIRS = f"""
WITH members AS MATERIALIZED (
    SELECT array_to_string(items, ' ') AS spelled, len(items) AS size, unnest(items) AS word
    FROM (SELECT DISTINCT {words("part_model_name")} AS items FROM part_names)
)
SELECT a.spelled AS words_a, b.spelled AS words_b,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM members a JOIN members b ON a.word = b.word AND a.spelled < b.spelled
GROUP BY a.spelled, b.spelled, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
"""
