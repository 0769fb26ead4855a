SELECT * EXCLUDE (source, row_no, product_key) REPLACE ('OUT_OF_STOCK' AS availability, 0::BIGINT AS availableQuantity)
FROM conformed_stored s
WHERE NOT EXISTS (SELECT 1 FROM feed WHERE feed.product_key = s.product_key)
