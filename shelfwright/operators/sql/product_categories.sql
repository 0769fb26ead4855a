SELECT line_no, place::INTEGER AS position, code, category = '' AS from_gallery, path
FROM (SELECT line_no, category, unnest(codes) AS code, generate_subscripts(codes, 1) AS place FROM feed)
LEFT JOIN tree USING (code)
