WITH RECURSIVE uses AS (
    SELECT product_key AS id, min(product_key) OVER (PARTITION BY kind, address) AS hub
    FROM products UNPIVOT (address FOR kind IN (product_global_url, main_sq_gy_800X800))
    WHERE address <> ''
),
links AS (SELECT id AS a, hub AS b FROM uses WHERE id <> hub UNION SELECT hub, id FROM uses WHERE id <> hub),
reached AS (
    SELECT DISTINCT hub AS origin, hub AS id FROM uses WHERE uses.id <> hub
    UNION
    SELECT origin, b FROM reached JOIN links ON a = id
)
SELECT id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size FROM reached GROUP BY id
