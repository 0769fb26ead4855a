SELECT row_no AS line_no, * EXCLUDE (source, row_no, product_key) FROM conformed
WHERE source = 'json' AND id IS NOT NULL AND title IS NOT NULL AND len([i FOR i IN images IF i.uri IS NULL]) = 0
