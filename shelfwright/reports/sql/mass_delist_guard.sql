WITH sizes AS (
    SELECT feed_date,
           (SELECT count(*) FROM listings l WHERE l.feed_date = f.feed_date) AS products,
           (SELECT count(*) FROM listings l WHERE l.feed_date = previous_date) AS earlier,
           (SELECT count(*) FROM listings l JOIN listings p USING (product_key)
            WHERE l.feed_date = f.feed_date AND p.feed_date = previous_date) AS kept
    FROM feeds f
)
SELECT feed_date, products, products - kept AS added, earlier - kept AS missing,
       missing / nullif(earlier, 0) AS missing_share, 5 * missing > earlier AS alarm
FROM sizes
