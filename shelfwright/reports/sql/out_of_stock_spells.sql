WITH days AS (
    SELECT p.product_key AS id, f.feed_date, l.line_no IS NULL AS absent, coalesce(quantity > 0, false) AS available,
           min(f.feed_date) FILTER (quantity > 0)
               OVER (PARTITION BY p.product_key ORDER BY f.feed_date DESC) AS back_date
    FROM (SELECT product_key, min(feed_date) AS launch FROM listings GROUP BY product_key) p
    JOIN feeds f ON f.feed_date >= launch
    LEFT JOIN listings l ON l.product_key = p.product_key AND l.feed_date = f.feed_date
)
SELECT id, min(feed_date) AS start_date, back_date, count(*)::INTEGER AS feeds,
       (count(*) FILTER (absent))::INTEGER AS delisted_feeds
FROM days WHERE NOT available
GROUP BY id, back_date
