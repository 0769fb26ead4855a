SELECT product_key AS id,
       CASE WHEN line_no IS NULL THEN 'stored_only' WHEN row_no IS NULL THEN 'feed_only' ELSE 'both' END AS presence,
       coalesce(s.copies, 0) AS stored_rows, coalesce(f.copies, 0) AS feed_rows, row_no, line_no
FROM (SELECT product_key, count(*) AS copies, min(row_no) AS row_no
      FROM nested_rows WHERE source = 'stored' GROUP BY product_key) s
FULL JOIN (SELECT product_key, count(*) AS copies, min(line_no) AS line_no FROM feed GROUP BY product_key) f
USING (product_key)
WHERE product_key IS NOT NULL
