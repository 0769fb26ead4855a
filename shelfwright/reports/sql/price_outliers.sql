WITH priced AS (SELECT product_key AS id, codes[1] AS code, sale_price AS price FROM products),
medians AS (
    SELECT code, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
    FROM priced WHERE price > 0 GROUP BY code HAVING count(*) >= 5
)
SELECT id, code, price, median_price, CASE WHEN price > median_price THEN 'high' ELSE 'low' END AS direction
FROM priced JOIN medians USING (code)
WHERE price > 8 * median_price OR price < median_price / 8
