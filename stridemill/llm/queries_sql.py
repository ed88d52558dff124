"""DuckDB equivalents of the full or partial ``queries`` results that can be expressed in SQL."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 5
"""

# The source mix columns that are independent of sampling and source weights.
DOCUMENT_SIZES = f"""
SELECT doc_id, len({_WORDS}) AS size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
FROM documents
"""
