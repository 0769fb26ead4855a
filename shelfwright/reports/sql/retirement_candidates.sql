SELECT * FROM (
    SELECT *, (SELECT count(*) FROM feeds WHERE feed_date > last_listed)::INTEGER AS missed_feeds
    FROM (SELECT product_key AS id, min(feed_date) AS first_listed, max(feed_date) AS last_listed
          FROM listings GROUP BY product_key)
)
WHERE missed_feeds >= 3
