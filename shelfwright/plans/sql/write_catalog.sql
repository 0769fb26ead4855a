SELECT * EXCLUDE (source, row_no, product_key) FROM conformed_stored
