SELECT code, count(*) AS uses, path
FROM (SELECT unnest(codes) AS code FROM feed) LEFT JOIN tree USING (code)
GROUP BY code, path
