SELECT code, name,
       CASE WHEN stop = code THEN 'cycle' WHEN list_contains(chain, stop) THEN 'below_cycle'
            ELSE 'orphan' END AS reason,
       CASE WHEN NOT list_contains(chain, stop) THEN stop END AS missing_code
FROM tree WHERE path IS NULL AND code <> '1'
