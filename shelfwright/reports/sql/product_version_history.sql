WITH states AS (
    SELECT p.product_key AS id, f.feed_date,
           {'listed': l.feed_date = f.feed_date, 'title': l.summary, 'price': l.sale_price,
            'availability': CASE WHEN l.feed_date = f.feed_date AND quantity > 0 THEN 'IN_STOCK' ELSE 'OUT_OF_STOCK' END
           } AS state
    FROM (SELECT product_key, min(feed_date) AS launch FROM listings GROUP BY product_key) p
    JOIN feeds f ON f.feed_date >= launch
    ASOF JOIN listings l ON l.product_key = p.product_key AND f.feed_date >= l.feed_date
),
changes AS (SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY feed_date))
SELECT id, (row_number() OVER by_date)::INTEGER AS version, feed_date AS valid_from,
       lead(feed_date) OVER by_date AS valid_to, state.*
FROM changes
WINDOW by_date AS (PARTITION BY id ORDER BY feed_date)
