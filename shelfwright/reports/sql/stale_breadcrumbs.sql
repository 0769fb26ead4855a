SELECT breadcrumb, count(*) AS products,
       count(*) FILTER (product_key NOT IN (SELECT product_key FROM products)) AS unlisted_products
FROM (SELECT DISTINCT product_key, unnest(categories) AS breadcrumb FROM stored)
WHERE breadcrumb IS NOT NULL AND breadcrumb NOT IN (SELECT path FROM tree WHERE path IS NOT NULL)
GROUP BY breadcrumb
