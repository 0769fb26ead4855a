SELECT line_no, column_name, written, mistake,
       CASE mistake WHEN 'decimal_comma' THEN replace(cell, ',', '.')
                    WHEN 'zero_fraction' THEN split_part(cell, '.', 1)
                    ELSE regexp_replace(cell, '[$ ,+]', '', 'g') END AS proposed
FROM (
    SELECT *, trim(written, ' ') AS cell,
           CASE WHEN column_name = 'inventory' THEN
                    CASE WHEN regexp_full_match(cell, '\d{1,3}(,\d{3})+') THEN 'thousands_mark'
                         WHEN regexp_full_match(cell, '\d+\.0*') THEN 'zero_fraction'
                         WHEN regexp_full_match(cell, '\d+\+') THEN 'lower_bound' END
                WHEN regexp_full_match(cell, '\$ *\d+(\.\d+)?') THEN 'currency_sign'
                WHEN regexp_full_match(cell, '\d+,\d{1,2}') THEN 'decimal_comma'
                WHEN regexp_full_match(cell, '\d{1,3}(,\d{3})+\.\d+') THEN 'thousands_mark' END AS mistake
    FROM feed UNPIVOT (written FOR column_name IN (salePrice, listPrice, inventory))
)
WHERE mistake IS NOT NULL
