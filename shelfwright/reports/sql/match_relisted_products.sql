WITH titles AS (
    SELECT product_key, p.line_no IS NULL AS is_old,
           list_distinct([lower(w) FOR w IN regexp_extract_all(coalesce(title, summary), '[\p{L}\p{Nd}]+')]) AS words
    FROM stored s FULL JOIN products p USING (product_key)
    WHERE s.row_no IS NULL OR p.line_no IS NULL
),
postings AS (SELECT product_key, is_old, len(words) AS size, unnest(words) AS word FROM titles)
SELECT o.product_key AS old_id, n.product_key AS new_id, count(*) / (o.size + n.size - count(*)) AS similarity
FROM postings o JOIN postings n ON o.word = n.word AND o.is_old AND NOT n.is_old
GROUP BY old_id, new_id, o.size, n.size
HAVING similarity >= 0.75
