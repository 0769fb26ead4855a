SELECT product_key AS id, date_published AS availableTime FROM products
