SELECT row_no, id, product_key FROM nested_rows WHERE source = 'stored'
