SELECT * EXCLUDE (good) FROM mapped WHERE good
