SELECT product_key::VARCHAR AS id, summary AS title, breadcrumbs AS categories, sale_price AS price, availability,
       quantity AS availableQuantity
FROM first_good_rows WHERE source = 'today'
