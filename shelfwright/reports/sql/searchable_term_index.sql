WITH texts AS (
    SELECT product_key AS id, true AS in_title, title AS text FROM stored
    UNION ALL
    SELECT product_key, false, unnest(flatten([a.value.text FOR a IN attributes IF a.value.searchable])) FROM stored
)
SELECT term, id, count(*) FILTER (in_title) AS title_hits, count(*) FILTER (NOT in_title) AS attribute_hits,
       count(*) OVER (PARTITION BY term) AS term_products
FROM (SELECT id, in_title, lower(unnest(regexp_extract_all(text, '[\p{L}\p{Nd}]+'))) AS term FROM texts)
GROUP BY term, id
