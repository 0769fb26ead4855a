WITH outcomes AS (
    SELECT file_id, product_key, quantity,
           NOT list_has_any(reasons, ['bad_id', 'bad_inventory', 'bad_price']) AS typable
    FROM checked JOIN csv_products USING (line_no) WHERE source = 'files'
)
SELECT file_id, count(typable) AS records, count(*) FILTER (typable) AS staged,
       count(*) FILTER (NOT typable) AS rejected,
       count(DISTINCT product_key) FILTER (typable) AS products, count(*) FILTER (typable AND quantity > 0) AS in_stock
FROM feed_files LEFT JOIN outcomes USING (file_id)
WHERE kind = 'products'
GROUP BY file_id
