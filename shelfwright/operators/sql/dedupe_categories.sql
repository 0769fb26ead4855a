SELECT code, min(line_no) AS line_no, arg_min(name, line_no) AS name, arg_min(parent, line_no) AS super_category,
       count(*) AS copies, count(DISTINCT name) > 1 AS name_conflict, count(DISTINCT parent) > 1 AS parent_conflict
FROM (SELECT line_no, coalesce(code, '') AS code, coalesce(name, '') AS name, coalesce(super_category, '') AS parent
      FROM category_feed)
GROUP BY code
