"""Naive DuckDB SQL reference implementations of selected ``llm.jobs``, used by the tests to verify job output."""

EXACT_COPIES = r"""
SELECT doc_id, first(doc_id) OVER (copies ORDER BY length(original) DESC, doc_id) AS keep_id,
       count(*) OVER copies AS group_size, doc_id = keep_id AS kept, sha256(normalised) AS text_sha256
FROM (SELECT doc_id, coalesce(text, '') AS original,
             regexp_replace(original, '[\x20\x09-\x0D]', '', 'g') AS normalised FROM documents)
WINDOW copies AS (PARTITION BY normalised)
"""

SIMILAR_EMBEDDINGS = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0),
links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b ON a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.95 END),
reached AS (
    SELECT vec_id, vec_id AS origin FROM embeddings
    UNION
    SELECT other, origin FROM reached JOIN links USING (vec_id) WHERE origin < other)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(origin) AS component_id, vec_id = min(origin) AS kept
FROM reached GROUP BY vec_id
"""
