WITH counts AS (
    SELECT column_name, text, count(*) AS n FROM feed UNPIVOT (text FOR column_name IN (
        productCode, summary, description, category, categoryGallery, salePrice, listPrice, inventory,
        product_global_url, main_sq_gy_800X800, sizes, prod_categ, sap_silhouette, sap_upper, sap_heelType,
        sap_toeShape, silhouette, materialUpper, materialMain, date_published))
    GROUP BY ALL
)
SELECT column_name,
       coalesce(sum(n) FILTER (text = ''), 0)::BIGINT AS blank_rows,
       coalesce(sum(n) FILTER (text <> ''), 0)::BIGINT AS filled_rows,
       coalesce(sum(n) FILTER (regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                               AND isfinite(try_cast(text AS DOUBLE))), 0)::BIGINT AS numeric_rows,
       count(*) FILTER (text <> '') AS distinct_values,
       max(length(text))::INTEGER AS max_length,
       first(text ORDER BY n DESC, text) FILTER (text <> '') AS top_value,
       coalesce(max(n) FILTER (text <> ''), 0) AS top_rows
FROM counts GROUP BY column_name
