"""Brute-force DuckDB reference queries for the exact retrieval jobs."""

_VALID_EMBEDDINGS_CTE = """
usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
      AND len([x FOR x IN embedding IF x <> 0]) > 0)"""

DOCUMENT_CHUNKS = """
SELECT doc_id, 'fixed' AS strategy, (start // 450 + 1)::INT AS chunk_no, start::INT AS start_offset,
       substring(text, start + 1, 500) AS chunk_text
FROM (SELECT *, unnest(range(0, greatest(length(text) - 50, 1), 450)) AS start FROM documents WHERE text <> '')
UNION ALL
SELECT doc_id, 'paragraph', (row_number() OVER (PARTITION BY doc_id ORDER BY n))::INT, start::INT, piece
FROM (
    SELECT *, sum(length(piece) + 1) OVER (PARTITION BY doc_id ORDER BY n) - length(piece) - 1 AS start
    FROM (SELECT doc_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS n
          FROM (SELECT doc_id, string_split(text, chr(10)) AS pieces FROM documents)))
WHERE trim(piece, ' ') <> ''"""

EMBEDDING_DUPLICATE_GROUPS = f"""
WITH RECURSIVE {_VALID_EMBEDDINGS_CTE},
links AS MATERIALIZED (
    SELECT a.vec_id AS a, b.vec_id AS b FROM usable a, usable b WHERE list_cosine_similarity(a.v, b.v) >= 0.4),
reached(vec_id, other) AS (SELECT a, b FROM links UNION SELECT vec_id, b FROM reached JOIN links ON a = other)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size, vec_id = group_id AS is_kept
FROM (SELECT vec_id, min(other) AS group_id FROM reached GROUP BY 1)"""

_TERMS = r"unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+')) AS term"

HYBRID_RETRIEVAL = f"""
WITH {_VALID_EMBEDDINGS_CTE},
held AS (SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, {_TERMS} FROM documents) GROUP BY ALL),
raw AS (
    SELECT item_id, doc_id, sum((1 + ln(tf)) * ln(1 + (SELECT count(*) FROM documents) / df)) AS raw
    FROM (SELECT DISTINCT item_id, {_TERMS} FROM benchmark) JOIN held USING (term)
    JOIN (SELECT term, count(*) AS df FROM held GROUP BY 1) USING (term) GROUP BY 1, 2),
scored AS (
    SELECT item_id, doc_id, raw / max(raw) OVER (PARTITION BY item_id) AS keyword_score,
           coalesce(list_cosine_similarity(q.v, d.v), 0) AS vector_score, (keyword_score + vector_score) / 2 AS score
    FROM raw LEFT JOIN usable q ON q.vec_id = item_id LEFT JOIN usable d ON d.vec_id = doc_id)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY round(score, 9) DESC, doc_id))::INT AS result_rank,
       doc_id, keyword_score, vector_score, score
FROM scored QUALIFY result_rank <= 5"""
