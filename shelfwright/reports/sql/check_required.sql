SELECT line_no, problem, product.id
FROM (
    SELECT *, unnest(CASE WHEN product IS NULL THEN ['malformed'] ELSE [
        CASE WHEN product.id IS NULL THEN 'missing_id' END,
        CASE WHEN product.title IS NULL THEN 'missing_title' END,
        CASE WHEN len([i FOR i IN product.images IF i.uri IS NULL]) > 0 THEN 'missing_image_uri' END] END) AS problem
    FROM json_lines
)
WHERE problem IS NOT NULL
