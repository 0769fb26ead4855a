SELECT product_key AS id, feed_date, lag(feed_date) OVER by_date AS previous_date,
       lag(sale_price) OVER by_date AS old_price, sale_price AS new_price,
       lag(availability) OVER by_date AS old_availability, availability AS new_availability
FROM listings WHERE sale_price IS NOT NULL AND quantity IS NOT NULL
WINDOW by_date AS (PARTITION BY product_key ORDER BY feed_date)
QUALIFY old_price <> new_price OR old_availability <> new_availability
