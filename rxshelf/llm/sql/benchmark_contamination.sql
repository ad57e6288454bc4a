WITH texts AS (
    SELECT *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
),
windows AS (
    SELECT item_id, least(len(words), 13) AS width,
           unnest([array_to_string(words[i:i + 12], ' ')
                   FOR i IN range(1, greatest(len(words) - 11, 2))]) AS passage
    FROM texts
    WHERE doc_id IS NULL AND len(words) > 0
),
passages AS (
    SELECT doc_id, width, first_word, string_agg(word, ' ') OVER onwards AS passage
    FROM (
        SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS first_word
        FROM texts
        WHERE doc_id IS NOT NULL
    ), (SELECT DISTINCT width FROM windows)
    WINDOW onwards AS (
        PARTITION BY doc_id, width ORDER BY first_word
        ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING
    )
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS hit_words, list_sort(list(DISTINCT item)) AS items
    FROM (
        SELECT doc_id, item_id::VARCHAR AS item,
               unnest(range(first_word, first_word + width)) AS word
        FROM passages JOIN windows USING (width, passage)
    )
    GROUP BY ALL
)
SELECT doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
