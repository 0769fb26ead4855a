WITH under AS (
    SELECT ancestor AS code, product_key, quantity, sale_price, bool_or(ancestor = used) AS direct
    FROM (SELECT p.*, unnest(chain) AS ancestor
          FROM (SELECT product_key, quantity, sale_price, unnest(codes) AS used FROM products) p
          JOIN tree ON tree.code = used AND path IS NOT NULL)
    GROUP BY ALL
)
SELECT code, count(product_key) AS products, count(*) FILTER (direct) AS direct_products,
       count(*) FILTER (quantity > 0) AS in_stock_products, min(sale_price) AS min_price, max(sale_price) AS max_price
FROM tree LEFT JOIN under USING (code)
WHERE path IS NOT NULL
GROUP BY code
