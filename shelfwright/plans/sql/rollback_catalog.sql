SELECT * EXCLUDE (as_of, first_feed, last_feed) FROM replayed
WHERE as_of = (SELECT max(feed_date) FROM feeds WHERE feed_date <= DATE '2025-03-10')
