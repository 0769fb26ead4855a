SELECT product_key AS id, date_published,
       CASE WHEN date_published = '' THEN 'blank' WHEN shape IS NULL THEN 'unknown'
            WHEN moment IS NULL THEN 'impossible' ELSE shape END AS form,
       moment AS published_at
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(date_published, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)')
                THEN 'zoned_time'
                WHEN regexp_full_match(date_published, '\d{4}-\d\d-\d\d') THEN 'date_only'
                WHEN regexp_full_match(date_published, '\d\d/\d\d/\d{4}') THEN 'day_first' END AS shape,
           CASE shape WHEN 'zoned_time' THEN try_cast(date_published AS TIMESTAMPTZ)
                      WHEN 'date_only' THEN timezone('UTC', try_strptime(date_published, '%Y-%m-%d'))
                      WHEN 'day_first' THEN timezone('UTC', try_strptime(date_published, '%d/%m/%Y')) END AS moment
    FROM products
)
