SELECT * FROM (
    SELECT coalesce(o.code, n.code) AS code,
           CASE WHEN o.code IS NULL THEN 'added' WHEN n.code IS NULL THEN 'removed'
                WHEN o.parent <> n.parent THEN 'moved' WHEN o.name <> n.name THEN 'renamed'
                WHEN o.path IS DISTINCT FROM n.path THEN 'inherited' END AS change,
           o.path AS old_path, n.path AS new_path
    FROM (SELECT * FROM trees WHERE source = 'prior') o FULL JOIN tree n ON o.code = n.code
)
WHERE change IS NOT NULL
