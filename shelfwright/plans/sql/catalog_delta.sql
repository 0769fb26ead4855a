WITH newer AS (
    SELECT id::BIGINT AS product_key, * FROM mapped WHERE good
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no) = 1
)
SELECT product_key AS id, CASE WHEN action = 'inserted' THEN 'added' ELSE 'changed' END AS change
FROM (SELECT product_key, action FROM refreshed WHERE source = 'today')
LEFT JOIN conformed_stored o USING (product_key)
LEFT JOIN newer n USING (product_key)
WHERE action = 'inserted'
   OR action = 'delisted' AND (o.availability, o.availableQuantity) IS DISTINCT FROM ('OUT_OF_STOCK', 0)
   OR action = 'replaced' AND (
        (o.id, o.type, o.primaryProductId, o.categories, o.title, o.description, o.attributes, o.tags, o.priceInfo,
         o.availability, o.availableQuantity, o.uri, o.images, o.sizes, o.materials) IS DISTINCT FROM
        (n.id, n.type, n.primaryProductId, n.categories, n.title, n.description, n.attributes, n.tags, n.priceInfo,
         n.availability, n.availableQuantity, n.uri, n.images, n.sizes, n.materials)
        OR coalesce(name, gtin, languageCode, expireTime, availableTime, retrievableFields, publishTime,
                    rating::VARCHAR, ttl::VARCHAR, o.audience::VARCHAR, colorInfo::VARCHAR) IS NOT NULL
        OR len(collectionMemberIds || brands || patterns || conditions) + len(o.fulfillmentInfo) + len(promotions) > 0)
