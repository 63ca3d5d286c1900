"""DuckDB reference queries that define expected job output independently of the Spark implementation."""

EXACT_DUPLICATES = r"""
WITH digests AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER preferred AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER preferred = 1 AS kept, text_sha256
FROM digests
WINDOW preferred AS (PARTITION BY text_sha256 ORDER BY code_points DESC, doc_id NULLS LAST)
"""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT doc_id, item_id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, NULL AS item_id, false AS is_item, text FROM documents
          UNION ALL SELECT NULL, item_id::VARCHAR, true, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE is_item AND len(words) > 0
), runs AS (
    SELECT doc_id, item_id, is_item, width, unnest(range(1, len(words) - width + 2)) AS first_word,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM texts JOIN widths ON NOT is_item OR width = least(len(words), 10)
), hit_words AS (
    SELECT found.doc_id, item.item_id, unnest(range(found.first_word, found.first_word + found.width)) AS word
    FROM runs found JOIN runs item USING (run)
    WHERE item.is_item AND NOT found.is_item
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE NOT is_item
"""
