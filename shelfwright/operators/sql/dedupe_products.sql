WITH texts AS (
    SELECT product_key, cell, text FROM feed UNPIVOT (text FOR cell IN (
        summary, description, category, categoryGallery, salePrice, listPrice, inventory, product_global_url,
        main_sq_gy_800X800, sizes, prod_categ, sap_silhouette, sap_upper, sap_heelType, sap_toeShape,
        silhouette, materialUpper, materialMain, date_published))
),
disputed AS (
    SELECT product_key, list(cell) FILTER (variants > 1) AS cells, max(copies) AS copies
    FROM (SELECT product_key, cell, count(DISTINCT text) AS variants, count(*) AS copies FROM texts GROUP BY ALL)
    GROUP BY product_key
)
SELECT product_key AS id, line_no, summary, salePrice, inventory, copies,
       [c FOR c IN [
        'summary', 'description', 'category', 'categoryGallery', 'salePrice', 'listPrice', 'inventory',
        'product_global_url', 'main_sq_gy_800X800', 'sizes', 'prod_categ', 'sap_silhouette', 'sap_upper',
        'sap_heelType', 'sap_toeShape', 'silhouette', 'materialUpper', 'materialMain', 'date_published'
       ] IF list_contains(disputed.cells, c)] AS conflicts
FROM products JOIN disputed USING (product_key)
