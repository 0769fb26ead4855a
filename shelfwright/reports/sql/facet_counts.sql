WITH choices AS (
    SELECT product_key, 'attributes' AS source, a.key AS facet, unnest(a.value.text) AS value
    FROM (SELECT product_key, unnest(attributes) AS a FROM stored) WHERE a.value.indexable
    UNION SELECT product_key, 'tags', 'tags', unnest(tags) FROM stored
    UNION SELECT product_key, 'sizes', 'sizes', unnest(sizes) FROM stored
    UNION SELECT product_key, 'materials', 'materials', unnest(materials) FROM stored
)
SELECT breadcrumb, source, facet, value, count(*) AS products,
       count(*) FILTER (availability = 'IN_STOCK') AS in_stock_products
FROM (SELECT DISTINCT product_key, availability, unnest(categories) AS breadcrumb FROM stored)
JOIN choices USING (product_key)
WHERE breadcrumb IS NOT NULL AND facet IS NOT NULL AND value <> ''
GROUP BY ALL
