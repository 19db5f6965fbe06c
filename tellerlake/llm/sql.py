"""DuckDB versions of the corpus queries expressible in SQL, using brute-force window comparison."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT 'document' AS side, doc_id AS id, text FROM documents
        UNION ALL SELECT 'item', item_id, text FROM benchmark
    )
), item_windows AS (
    SELECT id::VARCHAR AS item, least(len(words), 10) AS width, unnest([
        array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))
    ]) AS phrase
    FROM texts WHERE side = 'item' AND len(words) > 0
), document_windows AS (
    SELECT id, width, unnest(range(1, len(words) + 1)) AS start, unnest([
        array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) + 1)
    ]) AS phrase
    FROM texts, (SELECT DISTINCT width FROM item_windows) WHERE side = 'document'
), hits AS (
    SELECT id, count(DISTINCT position) AS n_hit, list_sort(list_distinct(list(item))) AS items
    FROM (
        SELECT id, item, unnest(range(start, start + width)) AS position
        FROM document_windows JOIN item_windows USING (width, phrase)
    )
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE side = 'document'
"""

REPEATED_PASSAGES = r"""
WITH words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS position
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS phrase, count(*) OVER ahead AS width
    FROM words
    WINDOW ahead AS (
        PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING
    )
), judged AS (
    SELECT *, width = 50 AND min(doc_id) OVER (PARTITION BY phrase) < doc_id AS repeats
    FROM windows
), marked AS (
    SELECT doc_id, position, word,
        bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY position ROWS 49 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT removed), ''))
        AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""
