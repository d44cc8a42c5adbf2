"""Brute-force DuckDB SQL reference implementations of two queries, used to test the Spark code."""

HIGHEST_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS steps
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT asked.vec_id AS query_id, other.vec_id, list_dot_product(asked.steps, other.steps)::BIGINT AS score
    FROM vectors asked JOIN vectors other ON asked.vec_id != other.vec_id AND len(asked.steps) = len(other.steps)
    WHERE asked.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 4, 1) + 1), lambda place: array_to_string(words[place:place + 4], ' ')
    )) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT one.doc_id, other.doc_id AS partner
    FROM (FROM shingles JOIN sizes USING (doc_id)) one
    JOIN (FROM shingles JOIN sizes USING (doc_id)) other ON one.shingle = other.shingle AND one.doc_id != other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
), reachable (doc_id, target) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reachable.doc_id, partner FROM reachable JOIN links ON target = links.doc_id
)
SELECT doc_id, size AS n_shingles,
    (SELECT min(target) FROM reachable WHERE reachable.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""
