SELECT * EXCLUDE (as_of, first_feed, last_feed), last_feed AS feed_date
FROM replayed WHERE as_of = (SELECT max(feed_date) FROM feeds)
