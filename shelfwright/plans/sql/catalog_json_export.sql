-- Non-finite numbers, which the export turns into null, are covered by the tests of the JSON writer.
SELECT * EXCLUDE (source, row_no, product_key) FROM conformed_stored
