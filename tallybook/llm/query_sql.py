"""DuckDB reference SQL for the exact corpus queries, using brute-force pairwise comparison. For small tables only."""

DOCUMENT_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, max(coalesce(text, '')) AS text FROM documents WHERE doc_id IS NOT NULL GROUP BY doc_id
), lowered AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM texts
), words AS (
    SELECT doc_id, unnest(listed) AS word, generate_subscripts(listed, 1) AS place, len(listed) AS n_words
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS listed FROM lowered)
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER four_words AS shingle
    FROM words
    WINDOW four_words AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY place <= greatest(n_words - 3, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), pairs AS (
    SELECT own.doc_id, other.doc_id AS other_id, count(*) AS common
    FROM shingles own JOIN shingles other ON own.shingle = other.shingle AND own.doc_id <> other.doc_id
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT pairs.doc_id, other_id
    FROM pairs JOIN sizes own ON own.doc_id = pairs.doc_id JOIN sizes other ON other.doc_id = other_id
    WHERE 100 * common >= 80 * (own.n_shingles + other.n_shingles - common)
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM texts
    UNION
    SELECT reachable.doc_id, other_id FROM reachable JOIN links ON links.doc_id = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, min(reached) = doc_id AS kept
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
"""

EXACT_EMBEDDING_NEIGHBOURS_SQL = """
WITH vectors AS (
    SELECT vec_id, max([floor(256 * x::DOUBLE) FOR x IN embedding]) AS steps
    FROM embeddings
    WHERE vec_id IS NOT NULL AND list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
    GROUP BY vec_id
), scores AS (
    SELECT asked.vec_id AS query_id, other.vec_id, list_inner_product(asked.steps, other.steps)::BIGINT AS score
    FROM vectors asked JOIN vectors other ON len(asked.steps) = len(other.steps) AND asked.vec_id <> other.vec_id
    WHERE asked.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""
