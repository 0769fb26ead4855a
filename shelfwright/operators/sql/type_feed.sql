SELECT line_no, product_key AS id, sale_price, list_price, quantity, availability FROM feed
