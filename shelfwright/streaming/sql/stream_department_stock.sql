SELECT date_trunc('week', feed_date)::DATE AS week_start, department, count(*) AS listings,
       count(*) FILTER (quantity <= 0) AS sold_out_listings, count(DISTINCT product_key) AS products
FROM listings JOIN tree ON tree.code = codes[1]
WHERE quantity IS NOT NULL AND department IS NOT NULL
GROUP BY week_start, department
