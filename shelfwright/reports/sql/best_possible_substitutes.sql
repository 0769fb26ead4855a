WITH features AS (
    SELECT *, count(*) OVER (PARTITION BY product_key) AS size
    FROM (SELECT DISTINCT product_key, availability, shelf, a.key AS attribute, unnest(a.value.text) AS text
          FROM (SELECT product_key, availability, categories[1] AS shelf, unnest(attributes) AS a FROM stored))
    WHERE attribute IS NOT NULL AND text IS NOT NULL
),
pairs AS (
    SELECT o.product_key AS id, s.product_key AS substitute_id, count(*) / (o.size + s.size - count(*)) AS similarity
    FROM features o JOIN features s USING (shelf, attribute, text)
    WHERE o.availability = 'OUT_OF_STOCK' AND s.availability = 'IN_STOCK'
    GROUP BY id, substitute_id, o.size, s.size
)
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY similarity DESC, substitute_id))::INTEGER AS rank,
       substitute_id, similarity
FROM pairs
QUALIFY rank <= 5
