SELECT product_key AS id,
       CASE WHEN p.breadcrumbs IS NULL THEN 'broken' WHEN o.breadcrumbs IS NULL THEN 'repaired'
            ELSE 'changed' END AS effect,
       o.breadcrumbs AS old_categories, p.breadcrumbs AS new_categories
FROM products p JOIN list_paths o ON o.codes = p.codes AND tree_source = 'prior'
WHERE o.breadcrumbs IS DISTINCT FROM p.breadcrumbs
