SELECT id, field
FROM (
    SELECT product_key AS id,
           COLUMNS(['name', 'gtin', 'languageCode', 'rating', 'expireTime', 'ttl', 'availableTime', 'audience',
                    'colorInfo', 'retrievableFields', 'publishTime']) IS NOT NULL,
           len(COLUMNS(['collectionMemberIds', 'brands', 'fulfillmentInfo', 'patterns', 'conditions',
                        'promotions'])) > 0
    FROM stored WHERE product_key IN (SELECT product_key FROM feed WHERE good)
) UNPIVOT (is_set FOR field IN (COLUMNS(* EXCLUDE (id))))
WHERE is_set
