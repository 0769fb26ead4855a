SELECT * FROM (
    SELECT product_key AS id,
           [c FOR c IN [
               CASE WHEN s.title IS DISTINCT FROM f.summary THEN 'title' END,
               CASE WHEN s.description IS DISTINCT FROM f.description THEN 'description' END,
               CASE WHEN s.uri IS DISTINCT FROM f.product_global_url THEN 'uri' END,
               CASE WHEN s.categories IS DISTINCT FROM f.breadcrumbs THEN 'categories' END,
               CASE WHEN s.priceInfo.price IS DISTINCT FROM f.sale_price THEN 'price' END,
               CASE WHEN s.priceInfo.originalPrice IS DISTINCT FROM f.list_price THEN 'originalPrice' END,
               CASE WHEN s.availability IS DISTINCT FROM f.availability THEN 'availability' END,
               CASE WHEN s.availableQuantity IS DISTINCT FROM f.quantity THEN 'availableQuantity' END
           ] IF c IS NOT NULL] AS changed_fields,
           s.priceInfo.price AS old_price, f.sale_price AS new_price,
           s.availableQuantity AS old_quantity, f.quantity AS new_quantity
    FROM stored s JOIN first_good_rows f USING (product_key)
    WHERE f.source = 'today'
)
WHERE len(changed_fields) > 0
