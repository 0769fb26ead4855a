WITH shares AS (
    SELECT feed_date, column_name, text, count(*) / sum(count(*)) OVER (PARTITION BY feed_date, column_name) AS share
    FROM archive UNPIVOT (text FOR column_name IN (
        prod_categ, sap_silhouette, sap_upper, sap_heelType, sap_toeShape, silhouette, materialUpper,
        materialMain))
    GROUP BY feed_date, column_name, text
),
earlier AS (
    SELECT f.feed_date, column_name, text, share AS old_share FROM feeds f JOIN shares s ON s.feed_date = previous_date
)
SELECT feed_date, column_name, coalesce(sum(share) FILTER (text = ''), 0) AS blank_share,
       CASE WHEN count(old_share) > 0 THEN sum(abs(coalesce(share, 0) - coalesce(old_share, 0))) / 2 END AS distance
FROM shares FULL JOIN earlier USING (feed_date, column_name, text)
GROUP BY feed_date, column_name
