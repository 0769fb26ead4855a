SELECT breadcrumb, (row_number() OVER (PARTITION BY breadcrumb ORDER BY saving_cents DESC, id))::INTEGER AS rank,
       id, title, price, saving_cents
FROM (
    SELECT DISTINCT unnest(breadcrumbs) AS breadcrumb, product_key AS id, summary AS title, sale_price AS price,
           try_cast(round(list_price * 100) - round(sale_price * 100) AS BIGINT) AS saving_cents
    FROM first_good_rows WHERE source = 'today' AND quantity > 0 AND sale_price > 0
)
WHERE saving_cents > 0
QUALIFY rank <= 10
