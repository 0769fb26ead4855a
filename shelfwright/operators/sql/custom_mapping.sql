WITH by_name AS (
    SELECT product_key, map(list(cell_name), list(text)) AS cell
    FROM products UNPIVOT (text FOR cell_name IN (
        productCode, summary, description, category, categoryGallery, salePrice, listPrice, inventory,
        product_global_url, main_sq_gy_800X800, sizes, prod_categ, sap_silhouette, sap_upper, sap_heelType,
        sap_toeShape, silhouette, materialUpper, materialMain, date_published))
    GROUP BY product_key
),
profiles AS (
    SELECT profile, coalesce(string_split(nullif(COLUMNS(* EXCLUDE (profile)), ''), ','), []) FROM mapping_profiles
)
SELECT profile, product_key AS id,
       [cell[c] FOR c IN p.tags IF cell[c] <> ''] AS tags,
       [{'key': c, 'value': {'text': [cell[c]], 'numbers': []::DOUBLE[],
                             'searchable': list_contains(attributes_searchable, c),
                             'indexable': list_contains(attributes_indexable, c)}}
        FOR c IN attributes_key IF cell[c] <> ''] AS attributes,
       [cell[c] FOR c IN p.materials IF cell[c] <> ''] AS materials
FROM by_name JOIN profiles p ON list_has_all(map_keys(cell), p.tags || attributes_key || p.materials)
