SELECT code, path, count(*) OVER (PARTITION BY path) AS codes_sharing, min(code) OVER (PARTITION BY path) AS first_code
FROM tree WHERE path IS NOT NULL
QUALIFY codes_sharing > 1
