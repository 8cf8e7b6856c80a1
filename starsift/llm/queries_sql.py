"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

EXACT_DUPLICATE_GROUPS = """
WITH one_per_id AS (
    SELECT doc_id, max(coalesce(text, '')) AS text FROM documents WHERE doc_id IS NOT NULL GROUP BY doc_id
), folded AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM one_per_id
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM folded
WINDOW copies AS (PARTITION BY text)
"""
