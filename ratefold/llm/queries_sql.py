"""DuckDB SQL equivalents of the corpus queries that can be expressed entirely in SQL."""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
), split AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), item_windows AS (
    SELECT id AS item_id, least(len(words), 10) AS width, unnest(list_transform(
        range(1, len(words) - least(len(words), 10) + 2),
        lambda i: array_to_string(words[i:i + 9], ' ')
    )) AS phrase
    FROM split WHERE kind = 'item' AND len(words) > 0
), document_windows AS (
    SELECT id AS doc_id, width, unnest(range(1, len(words) - width + 2)) AS first_word,
        unnest(list_transform(
            range(1, len(words) - width + 2), lambda i: array_to_string(words[i:i + width - 1], ' ')
        )) AS phrase
    FROM split JOIN (SELECT DISTINCT width FROM item_windows) ON len(words) >= width
    WHERE kind = 'document'
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item_id,
        unnest(range(first_word, first_word + width)) AS word
    FROM document_windows JOIN item_windows USING (width, phrase)
), per_document AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    per_document.doc_id IS NOT NULL AS contaminated
FROM split LEFT JOIN per_document ON id = per_document.doc_id
WHERE kind = 'document'
"""

ARCHIVED_PAGES = """
WITH hashed AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS hex,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, payload_bytes,
    array_to_string(list_transform(range(32), lambda i: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
        1 + ((('0x' || substr(hex, 1 + i // 8 * 10, 10))::BIGINT >> (35 - i % 8 * 5)) & 31)
    ]), '') AS payload_digest,
    if(page_id IS DISTINCT FROM original, 'revisit', 'response') AS record_type,
    if(page_id IS DISTINCT FROM original, original, NULL) AS refers_to
FROM hashed
"""
