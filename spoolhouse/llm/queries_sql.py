"""Reference SQL (DuckDB dialect) for validating the results of the corpus queries."""


def _shingles(table: str, id_column: str, words_sql: str) -> str:
    """Build a subquery of distinct five-word ``(id, shingle)`` rows. Fewer words form one shingle."""
    return f"""(
        SELECT DISTINCT id, array_to_string(words[start:start + 4], ' ') AS shingle
        FROM (SELECT {id_column} AS id, coalesce({words_sql}, []) AS words FROM {table}),
             unnest(generate_series(1, least(len(words), greatest(len(words) - 4, 1)))) AS t(start)
    )"""


_ALPHANUMERIC_WORDS_SQL = r"regexp_extract_all(lower(text), '[\pL\pM\pN]+')"
_WHITESPACE_WORDS_SQL = r"""regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+')
"""

BENCHMARK_LEAKS = f"""
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS size
    FROM {_shingles("benchmark", "item_id", _ALPHANUMERIC_WORDS_SQL)}
)
SELECT d.id AS doc_id, items.id AS item_id, size AS item_shingles, count(*) AS shared_shingles,
       count(*) / size AS containment
FROM {_shingles("documents", "doc_id", _ALPHANUMERIC_WORDS_SQL)} d JOIN items USING (shingle)
GROUP BY d.id, items.id, size HAVING 100 * count(*) >= 75 * size
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE sets AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY id) AS size
    FROM {_shingles("documents", "doc_id", _WHITESPACE_WORDS_SQL)}
), links AS MATERIALIZED (
    SELECT a.id, b.id AS other FROM sets a JOIN sets b ON a.shingle = b.shingle AND a.id != b.id
    GROUP BY a.id, b.id, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reached(id, origin) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT other, origin FROM reached JOIN links USING (id)
)
SELECT doc_id, (SELECT count(*) FROM sets WHERE id = doc_id) AS n_shingles,
       (SELECT min(origin) FROM reached WHERE id = doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE id = doc_id) AS n_links
FROM documents
"""
