SELECT * EXCLUDE (source, product_key) FROM conformed WHERE source = 'stored'
