WITH gaps AS (
    SELECT coalesce(split_part(categories[1], ' > ', 1), '') AS department_name,
           coalesce(title, '') = '' AS title_gap,
           coalesce(description, '') = '' AS description_gap,
           coalesce(uri, '') = '' AS uri_gap,
           coalesce(len([i FOR i IN images IF i.uri <> '']), 0) = 0 AS image_gap,
           (isfinite(priceInfo.price) AND priceInfo.price > 0) IS NOT TRUE AS price_gap,
           coalesce(len(attributes), 0) = 0 AS attribute_gap
    FROM stored
)
SELECT department_name, count(*) AS products,
       count(*) FILTER (title_gap) AS no_title, count(*) FILTER (description_gap) AS no_description,
       count(*) FILTER (uri_gap) AS no_uri, count(*) FILTER (image_gap) AS no_image,
       count(*) FILTER (price_gap) AS no_price, count(*) FILTER (attribute_gap) AS no_attributes,
       count(*) FILTER (NOT (title_gap OR description_gap OR uri_gap OR image_gap OR price_gap OR attribute_gap))
           AS complete
FROM gaps GROUP BY department_name
