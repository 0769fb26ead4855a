WITH runs AS (
    SELECT feed_date, count(*) AS feed_rows, count(*) FILTER (NOT good) AS bad_rows, bad_rows = 0 AS committed
    FROM archive GROUP BY feed_date
),
loaded AS (SELECT * FROM listings WHERE feed_date IN (SELECT feed_date FROM runs WHERE committed))
SELECT * EXCLUDE (last_load),
       (SELECT count(DISTINCT product_key) FROM loaded l WHERE l.feed_date <= r.feed_date) AS catalog_rows,
       (SELECT count(*) FROM loaded l WHERE l.feed_date = last_load AND quantity > 0) AS in_stock_rows
FROM (SELECT *, max(feed_date) FILTER (committed) OVER (ORDER BY feed_date) AS last_load FROM runs) r
