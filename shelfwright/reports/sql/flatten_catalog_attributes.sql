WITH entries AS (
    SELECT *, coalesce(len(a.value.text), 0) AS texts, texts + coalesce(len(a.value.numbers), 0) AS total
    FROM (SELECT product_key, unnest(attributes) AS a, generate_subscripts(attributes, 1) AS place FROM stored)
)
SELECT product_key AS id, place::INTEGER AS attribute_no, n::INTEGER AS value_no, a.key AS attribute_key,
       a.value.text[n] AS text_value, CASE WHEN n > texts THEN a.value.numbers[n - texts] END AS number_value,
       a.value.searchable, a.value.indexable
FROM (SELECT *, unnest(generate_series(least(total, 1), total)) AS n FROM entries)
