SELECT code, count(*) AS estimated_rows, (SELECT count(*) FROM feed_history) AS total_rows
FROM (SELECT unnest(list_distinct(string_split(coalesce(nullif(category, ''), categoryGallery, ''), ','))) AS code
      FROM feed_history)
WHERE code <> ''
GROUP BY code
HAVING 100 * count(*) >= (SELECT count(*) FROM feed_history)
