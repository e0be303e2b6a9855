WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(
        ' ', word, lead(word, 1) OVER onward, lead(word, 2) OVER onward, lead(word, 3) OVER onward) AS shingle
    FROM placed
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 3, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS n_shared
    FROM shingles one JOIN shingles other USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes one ON one.doc_id = a JOIN sizes other ON other.doc_id = b
    WHERE 100 * n_shared >= 85 * (one.n_shingles + other.n_shingles - n_shared)
), reachable (doc_id, target) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT b, target FROM reachable JOIN links ON a = doc_id WHERE target < b
)
SELECT doc_id, n_shingles, min(target) AS component_id FROM sizes JOIN reachable USING (doc_id) GROUP BY ALL
