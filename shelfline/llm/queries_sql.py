"""Brute-force DuckDB queries for the corpus reports that can be expressed in SQL."""

_IS_FINITE_SQL = (
    "len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0"
)

NEAREST_VECTORS = f"""
WITH quantised AS MATERIALIZED (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings WHERE {_IS_FINITE_SQL}
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM quantised q JOIN quantised c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 5
"""

EMBEDDING_GROUPS = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings WHERE {_IS_FINITE_SQL} AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.93
), reachable(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT r.vec_id, l.other FROM reachable r JOIN links l ON l.vec_id = r.other
)
SELECT vec_id,
       (SELECT count(*) FROM links l WHERE l.vec_id = r.vec_id) AS n_links,
       min(other) AS component_id,
       vec_id = min(other) AS kept
FROM reachable r GROUP BY vec_id
"""
