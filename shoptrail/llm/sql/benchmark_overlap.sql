WITH worded AS (
    SELECT doc_id, item, row_number() OVER () AS text_no, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, NULL AS item, text FROM documents
          UNION ALL SELECT NULL, CAST(item_id AS VARCHAR), text FROM benchmark)
), onward AS (
    SELECT doc_id, item, n_words, place,
           list(word) OVER (PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT doc_id, item, text_no, len(words) AS n_words, unnest(words) AS word,
                 generate_subscripts(words, 1) AS place
          FROM worded)
), item_windows AS (
    SELECT item, ahead AS words FROM onward WHERE doc_id IS NULL AND place <= greatest(n_words - 9, 1)
), document_windows AS (
    SELECT doc_id, place, ahead[:width] AS words
    FROM onward JOIN (SELECT DISTINCT len(words) AS width FROM item_windows) ON width <= len(ahead)
    WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT doc_id, item, unnest(range(place, place + len(words))) AS hit
          FROM document_windows JOIN item_windows USING (words))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
