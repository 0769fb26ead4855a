SELECT a.key, a.value.searchable, a.value.indexable, count(*) AS feed_rows
FROM (SELECT unnest(attributes) AS a FROM mapped)
GROUP BY ALL
