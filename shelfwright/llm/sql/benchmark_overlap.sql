WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, is_item, id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM texts WHERE is_item AND len(words) > 0
), places AS (
    SELECT *, list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM (SELECT row_no, is_item, id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
), item_windows AS (
    SELECT id AS item_id, ahead AS phrase FROM places WHERE is_item AND (place = 0 OR len(ahead) = 13)
), document_windows AS (
    SELECT row_no, place, width, ahead[1:width] AS phrase
    FROM places JOIN widths ON width <= len(ahead) WHERE NOT is_item
), hit_words AS (
    SELECT row_no, item_id, unnest(range(place, place + width)) AS hit_place
    FROM document_windows JOIN item_windows USING (phrase)
), hits AS (
    SELECT row_no, count(DISTINCT hit_place) AS hit, count(DISTINCT item_id) AS items,
           string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS listed
    FROM hit_words GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, coalesce(20 * hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (row_no) WHERE NOT is_item
