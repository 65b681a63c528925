WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts WHERE doc_id NOTNULL),
runs AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM words
),
windows AS (
    SELECT item_id, unnest([words[place : place + 9] FOR place IN generate_series(1, greatest(len(words) - 9, 1))]) AS run
    FROM texts
    WHERE doc_id IS NULL AND len(words) > 0
),
found AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS hit
    FROM (SELECT doc_id, place, size, run[:size] AS run FROM runs, (SELECT DISTINCT len(run) AS size FROM windows))
    JOIN windows USING (run)
    WHERE len(run) = size
)
SELECT
    doc_id,
    any_value(n_words) AS n_words,
    count(DISTINCT hit) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), '')) AS items_sha256,
    count(hit) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts WHERE doc_id NOTNULL)
LEFT JOIN found USING (doc_id)
GROUP BY doc_id
