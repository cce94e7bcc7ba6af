"""DuckDB SQL reference implementations of some queries in :mod:`scanhouse.llm.queries`. Not designed to scale."""

_WORDS_SQL = r"""
    regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    )
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE
    texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
    pairs AS (SELECT doc_id, len(words) AS length, unnest(words) AS word, unnest(words[2:]) AS following FROM texts),
    shingles AS (
        SELECT DISTINCT doc_id, concat_ws(' ', word, following) AS shingle
        FROM pairs WHERE following IS NOT NULL OR length = 1
    ),
    sizes AS (SELECT doc_id, count(shingle) AS size FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    shared AS (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ),
    links AS (
        SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * common >= 80 * (a.size + b.size - common)
    ),
    reachable(doc_id, reached) AS (
        SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, other FROM reachable JOIN links ON one = reached
    )
SELECT doc_id, size AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reachable USING (doc_id) GROUP BY doc_id, size
"""

NEAREST_CODES = """
WITH
    usable AS (
        SELECT vec_id, embedding FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
            AND len(list_filter(embedding, lambda x: x <> 0)) > 0
    ),
    distances AS (
        SELECT q.vec_id AS query_id, v.vec_id,
            len(list_filter(list_zip(q.embedding, v.embedding), lambda x: (x[1] > 0) <> (x[2] > 0)))::INT AS distance
        FROM usable q JOIN usable v ON q.vec_id <> v.vec_id WHERE q.vec_id % 20 = 0
    )
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY distance, vec_id)::INT AS rank, vec_id, distance
FROM distances QUALIFY rank <= 20
"""
