SELECT * FROM stored_catalog
