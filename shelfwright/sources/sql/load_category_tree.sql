SELECT code, name, parent AS super_category, records, path
FROM trees JOIN (SELECT code, count(*) AS records FROM csv_categories GROUP BY code) USING (code)
WHERE source = 'files'
