"""DuckDB reference queries that compute the expected results for the corpus queries expressible in SQL."""

_FOLD = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS components
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT asking.vec_id AS query_id, other.vec_id,
           list_inner_product(asking.components, other.components)::BIGINT AS score
    FROM vectors AS asking JOIN vectors AS other ON asking.vec_id <> other.vec_id
    WHERE asking.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(translate(text, {_FOLD}), '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', unnest(words[:-3]), unnest(words[2:-2]), unnest(words[3:])) AS shingle
    FROM split WHERE len(words) >= 3
    UNION ALL
    SELECT doc_id, array_to_string(words, ' ') FROM split WHERE len(words) IN (1, 2)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT pairs.doc_id, partner
    FROM (SELECT one.doc_id, other.doc_id AS partner, count(*) AS common
          FROM shingles AS one JOIN shingles AS other ON one.shingle = other.shingle AND one.doc_id <> other.doc_id
          GROUP BY ALL) AS pairs
    JOIN sizes AS one ON one.doc_id = pairs.doc_id
    JOIN sizes AS other ON other.doc_id = partner
    WHERE 100 * common >= 90 * (one.n_shingles + other.n_shingles - common)
), reached AS (
    SELECT doc_id, doc_id AS member FROM documents
    UNION
    SELECT reached.doc_id, partner FROM reached JOIN links ON links.doc_id = member
)
SELECT doc_id, n_shingles, component_id, coalesce(n_links, 0) AS n_links
FROM sizes
JOIN (SELECT doc_id, min(member) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
LEFT JOIN (SELECT doc_id, count(*) AS n_links FROM links GROUP BY doc_id) USING (doc_id)
"""

COMMON_LINE_REMOVAL = rf"""
WITH lines AS (
    SELECT doc_id, unnest(split) AS line, generate_subscripts(split, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS split FROM documents)
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'), {_FOLD}) AS key FROM lines
), judged AS (
    SELECT *, length(key) >= 20 AND count(DISTINCT doc_id) OVER alike >= 3
              AND doc_id < max(doc_id) OVER alike AS dropped
    FROM keyed
    WINDOW alike AS (PARTITION BY key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged
GROUP BY doc_id
"""
