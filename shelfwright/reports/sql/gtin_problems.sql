SELECT product_key AS id, gtin,
       CASE WHEN number IS NULL THEN 'malformed'
            WHEN list_sum([(number // (10 ** p)::BIGINT % 10) * (1 + 2 * (p % 2)) FOR p IN range(14)]) % 10 <> 0
            THEN 'bad_check_digit'
            WHEN count(*) OVER (PARTITION BY number) > 1 THEN 'shared' END AS problem
FROM (SELECT *, CASE WHEN regexp_full_match(gtin, '\d{8}|\d{12,14}') THEN gtin::BIGINT END AS number FROM stored)
WHERE gtin IS NOT NULL
QUALIFY problem IS NOT NULL
