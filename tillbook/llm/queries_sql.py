"""Brute-force DuckDB reference implementations of the ``queries`` expressible in SQL. Tests compare the two."""

HIGHEST_INNER_PRODUCTS = """
    WITH quantised AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
        FROM embeddings
        WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
    ), scored AS (
        SELECT query.vec_id AS query_id, other.vec_id, list_dot_product(query.vector, other.vector)::BIGINT AS score
        FROM quantised query JOIN quantised other ON other.vec_id <> query.vec_id
        WHERE query.vec_id % 50 = 0
    )
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
    FROM scored QUALIFY rank <= 5
"""

NEAR_DUPLICATE_GROUPS = r"""
    WITH RECURSIVE worded AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
        FROM documents
    ), sets AS MATERIALIZED (
        SELECT doc_id, list_distinct(list_transform(
            range(1, greatest(len(words) - 4, sign(len(words))) + 1),
            lambda first: array_to_string(words[first:first + 4], ' ')
        )) AS shingles
        FROM worded
    ), members AS MATERIALIZED (
        SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
    ), links AS MATERIALIZED (
        SELECT one.doc_id AS source, other.doc_id AS target
        FROM members one JOIN members other USING (shingle)
        GROUP BY one.doc_id, other.doc_id, one.size, other.size
        HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
    ), reachable(doc_id, reached) AS (
        SELECT doc_id, doc_id FROM sets
        UNION
        SELECT doc_id, target FROM reachable JOIN links ON source = reached
    )
    SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
    FROM sets JOIN (SELECT doc_id, min(reached) AS component_id FROM reachable GROUP BY doc_id) USING (doc_id)
"""
