WITH folded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), placed AS (
    SELECT is_item, id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM folded
), ahead AS (
    SELECT *, list(word) OVER (PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM placed
), wanted AS (
    SELECT id AS item_id, run FROM ahead WHERE is_item AND len(run) = least(n_words, 10)
), found AS (
    SELECT id, item_id, unnest(range(place, place + width)) AS place
    FROM (SELECT id, place, run, unnest((SELECT list(DISTINCT len(run)) FROM wanted)) AS width FROM ahead WHERE NOT is_item) seen
    JOIN wanted ON seen.run[:width] = wanted.run AND width = len(wanted.run)
), hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items FROM found GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM folded LEFT JOIN hits USING (id) WHERE NOT is_item
