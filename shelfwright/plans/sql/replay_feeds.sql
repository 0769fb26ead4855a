SELECT * EXCLUDE (as_of) FROM replayed WHERE as_of = (SELECT max(feed_date) FROM feeds)
