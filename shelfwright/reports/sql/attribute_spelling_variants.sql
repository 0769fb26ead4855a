WITH spellings AS (
    SELECT column_name, spelling, regexp_replace(trim(lower(spelling), ' '), ' +', ' ', 'g') AS normal_form,
           count(*) AS products
    FROM products UNPIVOT (spelling FOR column_name IN (
        sap_silhouette, sap_upper, sap_heelType, sap_toeShape, silhouette, materialUpper, materialMain))
    GROUP BY ALL
)
SELECT *, first(spelling) OVER (PARTITION BY column_name, normal_form ORDER BY products DESC, spelling) AS preferred
FROM spellings WHERE normal_form <> ''
QUALIFY count(*) OVER (PARTITION BY column_name, normal_form) > 1
