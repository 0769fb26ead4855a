SELECT line_no, sizes_status AS status, CASE WHEN sizes_status <> 'malformed' THEN mapped.sizes END AS labels
FROM feed JOIN mapped USING (line_no)
