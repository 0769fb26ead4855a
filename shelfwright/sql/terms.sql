-- Terms shared by the SQL statements of all queries.
WITH RECURSIVE

-- The records of the delivered CSV files, each as a map from header name to cell.
csv_lines AS (
    SELECT file_id, kind, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS record_no
    FROM (SELECT *, regexp_extract_all(content, '(?:"[^"]*"|[^"\r\n])+') AS lines FROM feed_files)
),
csv_cells AS (
    SELECT file_id, kind, record_no,
           [CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END
            FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
    FROM csv_lines
),
csv_records AS (
    SELECT r.file_id, r.kind, r.record_no, row_number() OVER (ORDER BY r.file_id, r.record_no) AS line_no,
           map(h.cells, list_resize(r.cells, len(h.cells), '')) AS cell
    FROM csv_cells r JOIN csv_cells h ON h.file_id = r.file_id AND h.record_no = 0
    WHERE r.record_no > 0
),
csv_categories AS (
    SELECT file_id, record_no, line_no,
           cell['code'] AS code, cell['name'] AS name, cell['super_category'] AS super_category
    FROM csv_records WHERE kind = 'categories'
),
csv_products AS (
    SELECT file_id, record_no, line_no,
           cell['productCode'] AS productCode, cell['summary'] AS summary, cell['description'] AS description,
           cell['category'] AS category, cell['categoryGallery'] AS categoryGallery,
           cell['salePrice'] AS salePrice, cell['listPrice'] AS listPrice, cell['inventory'] AS inventory,
           cell['product_global_url'] AS product_global_url, cell['main_sq_gy_800X800'] AS main_sq_gy_800X800,
           cell['sizes'] AS sizes, cell['prod_categ'] AS prod_categ,
           cell['sap_silhouette'] AS sap_silhouette, cell['sap_upper'] AS sap_upper,
           cell['sap_heelType'] AS sap_heelType, cell['sap_toeShape'] AS sap_toeShape,
           cell['silhouette'] AS silhouette, cell['materialUpper'] AS materialUpper,
           cell['materialMain'] AS materialMain, cell['date_published'] AS date_published
    FROM csv_records WHERE kind = 'products'
),

-- The first row of each code in each of the three trees.
nodes AS (
    SELECT source, coalesce(code, '') AS code, coalesce(name, '') AS name, coalesce(super_category, '') AS parent
    FROM (
        SELECT 'today' AS source, * FROM category_feed
        UNION ALL BY NAME SELECT 'prior' AS source, * FROM prior_categories
        UNION ALL BY NAME SELECT 'files' AS source, * FROM csv_categories
    )
    QUALIFY row_number() OVER (PARTITION BY source, coalesce(code, '') ORDER BY line_no) = 1
),
-- Each code's walk up the tree, one parent at a time, until the root, a missing row or a repeat.
steps AS (
    SELECT source, code, [code] AS chain, [name] AS names, parent AS stop FROM nodes
    UNION ALL
    SELECT s.source, s.code, list_append(s.chain, n.code), list_append(s.names, n.name), n.parent
    FROM steps s JOIN nodes n ON n.source = s.source AND n.code = s.stop
    WHERE s.stop <> '1' AND NOT list_contains(s.chain, n.code)
),
trees AS (
    SELECT *,
           CASE WHEN stop = '1' THEN coalesce(array_to_string([n FOR n IN list_reverse(names) IF n <> ''], ' > '), '')
           END AS path,
           CASE WHEN stop = '1' THEN chain[-1] END AS department
    FROM steps JOIN nodes USING (source, code)
    QUALIFY row_number() OVER (PARTITION BY source, code ORDER BY len(chain) DESC) = 1
),
tree AS (SELECT * FROM trees WHERE source = 'today'),

-- The rows of today's feed, of the archived feeds and of the delivered files, typed and checked.
cells AS (
    SELECT source, feed_date, received_at, line_no,
           coalesce(COLUMNS(* EXCLUDE (source, feed_date, received_at, line_no, file_id, record_no)), '')
    FROM (
        SELECT 'today' AS source, * FROM product_feed
        UNION ALL BY NAME SELECT DISTINCT 'history' AS source, * FROM feed_history
        UNION ALL BY NAME SELECT 'files' AS source, * FROM csv_products
    )
),
typed AS (
    SELECT cells.*,
           CASE WHEN regexp_full_match(productCode, whole) THEN try_cast(productCode AS BIGINT) END AS product_key,
           CASE WHEN regexp_full_match(inventory, whole) THEN try_cast(inventory AS BIGINT) END AS quantity,
           CASE WHEN regexp_full_match(salePrice, number) AND isfinite(try_cast(salePrice AS DOUBLE))
                THEN try_cast(salePrice AS DOUBLE) END AS sale_price,
           CASE WHEN regexp_full_match(listPrice, number) AND isfinite(try_cast(listPrice AS DOUBLE))
                THEN try_cast(listPrice AS DOUBLE) END AS list_price,
           string_split(CASE WHEN category = '' THEN categoryGallery ELSE category END, ',') AS codes,
           CASE WHEN sizes = '' THEN 'blank'
                WHEN contains(sizes, 'One Size') THEN 'one_size'
                WHEN len([s FOR s IN string_split(sizes, ',') IF NOT contains(s, ':')]) > 0 THEN 'malformed'
                ELSE 'sized' END AS sizes_status
    FROM cells, (SELECT ' *[+-]?[0-9]+ *' AS whole, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *' AS number)
),
list_paths AS (
    SELECT tree_source, codes,
           CASE WHEN count(t.path) = count(*) THEN list(t.path ORDER BY place) END AS breadcrumbs
    FROM (SELECT codes, unnest(codes) AS used, generate_subscripts(codes, 1) AS place
          FROM (SELECT DISTINCT codes FROM typed))
    JOIN (VALUES ('today'), ('prior'), ('files')) AS sources(tree_source) ON true
    LEFT JOIN trees t ON t.source = tree_source AND t.code = used
    GROUP BY tree_source, codes
),
checked AS (
    SELECT typed.*, breadcrumbs,
           CASE WHEN quantity > 0 THEN 'IN_STOCK' WHEN quantity <= 0 THEN 'OUT_OF_STOCK' END AS availability,
           [r FOR r IN [CASE WHEN product_key IS NULL THEN 'bad_id' END,
                        CASE WHEN quantity IS NULL THEN 'bad_inventory' END,
                        CASE WHEN sale_price IS NULL OR list_price IS NULL THEN 'bad_price' END,
                        CASE WHEN breadcrumbs IS NULL THEN 'unresolved_category' END,
                        CASE WHEN sizes_status = 'malformed' THEN 'bad_sizes' END] IF r IS NOT NULL] AS reasons,
           len([r FOR r IN reasons IF r <> 'bad_sizes']) = 0 AS good
    FROM typed JOIN list_paths l ON l.codes = typed.codes AND tree_source = replace(source, 'history', 'today')
),
feed AS (SELECT * FROM checked WHERE source = 'today'),
archive AS (SELECT * FROM checked WHERE source = 'history'),
feeds AS (
    SELECT feed_date, lag(feed_date) OVER (ORDER BY feed_date) AS previous_date
    FROM (SELECT DISTINCT feed_date FROM feed_history)
),

-- The first row of each product in each feed, and its first good row.
first_rows AS (
    SELECT * FROM checked WHERE product_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source, feed_date, product_key ORDER BY line_no) = 1
),
products AS (SELECT * FROM first_rows WHERE source = 'today'),
listings AS (SELECT * FROM first_rows WHERE source = 'history'),
first_good_rows AS (
    SELECT * FROM checked WHERE good
    QUALIFY row_number() OVER (PARTITION BY source, feed_date, product_key ORDER BY line_no) = 1
),

-- Today's rows as nested products under the default options.
mapped AS (
    SELECT good, line_no, product_key::VARCHAR AS id, 'PRIMARY' AS type, product_key::VARCHAR AS primaryProductId,
           breadcrumbs AS categories, summary AS title, description,
           [{'key': a[1], 'value': {'text': [a[2]], 'numbers': []::DOUBLE[], 'searchable': a[1] = 'sap_upper',
                                    'indexable': a[1] IN ('sap_silhouette', 'sap_upper')}}
            FOR a IN [['sap_silhouette', sap_silhouette], ['sap_upper', sap_upper], ['sap_heelType', sap_heelType],
                      ['sap_toeShape', sap_toeShape], ['silhouette', silhouette], ['materialUpper', materialUpper],
                      ['materialMain', materialMain]] IF a[2] <> ''] AS attributes,
           [t FOR t IN [prod_categ] IF t <> ''] AS tags,
           {'currencyCode': 'USD', 'price': sale_price, 'originalPrice': list_price, 'cost': NULL::DOUBLE,
            'priceEffectiveTime': NULL::VARCHAR, 'priceExpireTime': NULL::VARCHAR} AS priceInfo,
           availability, quantity AS availableQuantity,
           []::STRUCT(type VARCHAR, placeIds VARCHAR[])[] AS fulfillmentInfo,
           product_global_url AS uri,
           [{'uri': main_sq_gy_800X800, 'height': 800::BIGINT, 'width': 800::BIGINT}] AS images,
           NULL::STRUCT(genders VARCHAR[], ageGroups VARCHAR[]) AS audience,
           [split_part(s, ':', 2) FOR s IN string_split(feed.sizes, ',') IF sizes_status = 'sized'] AS sizes,
           [m FOR m IN [materialMain] IF m <> ''] AS materials
    FROM feed
),

-- Stored rows and JSON records in the catalog layout. DuckDB converts between JSON types freely, so of the
-- ill-typed values only quoted numbers are recognised here; the tests of the JSON reader cover the others.
json_objects AS (
    SELECT line_no,
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') AND NOT regexp_matches(payload,
                     '"(availableQuantity|price|originalPrice|cost|height|width|ratingCount|averageRating)":\s*"')
                THEN payload END AS payload
    FROM product_json
),
json_lines AS (
    SELECT line_no,
           json_transform(payload, '{
               "name": "TEXT", "id": "TEXT", "type": "TEXT", "primaryProductId": "TEXT",
               "collectionMemberIds": ["TEXT"], "gtin": "TEXT", "categories": ["TEXT"], "title": "TEXT",
               "brands": ["TEXT"], "description": "TEXT", "languageCode": "TEXT",
               "attributes": [{"key": "TEXT", "value":
                   {"text": ["TEXT"], "numbers": ["DOUBLE"], "searchable": "BOOL", "indexable": "BOOL"}}],
               "tags": ["TEXT"],
               "priceInfo": {"currencyCode": "TEXT", "price": "DOUBLE", "originalPrice": "DOUBLE", "cost": "DOUBLE",
                             "priceEffectiveTime": "TEXT", "priceExpireTime": "TEXT"},
               "rating": {"ratingCount": "BIGINT", "averageRating": "DOUBLE", "ratingHistogram": ["BIGINT"]},
               "expireTime": "TEXT", "ttl": {"seconds": "BIGINT", "nanos": "BIGINT"}, "availableTime": "TEXT",
               "availability": "TEXT", "availableQuantity": "BIGINT",
               "fulfillmentInfo": [{"type": "TEXT", "placeIds": ["TEXT"]}], "uri": "TEXT",
               "images": [{"uri": "TEXT", "height": "BIGINT", "width": "BIGINT"}],
               "audience": {"genders": ["TEXT"], "ageGroups": ["TEXT"]},
               "colorInfo": {"colorFamilies": ["TEXT"], "colors": ["TEXT"]},
               "sizes": ["TEXT"], "materials": ["TEXT"], "patterns": ["TEXT"], "conditions": ["TEXT"],
               "retrievableFields": "TEXT", "publishTime": "TEXT", "promotions": [{"promotionId": "TEXT"}]}') AS product
    FROM json_objects
),
nested_rows AS (
    SELECT *, CASE WHEN regexp_full_match(id, ' *[+-]?[0-9]+ *') THEN try_cast(id AS BIGINT) END AS product_key
    FROM (
        SELECT 'stored' AS source, * FROM stored_catalog
        UNION ALL BY NAME
        SELECT 'json' AS source, line_no AS row_no, product.* FROM json_lines WHERE product IS NOT NULL
    )
),
stored AS (
    SELECT * FROM nested_rows WHERE source = 'stored' AND product_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_key ORDER BY row_no) = 1
),
-- The same rows with null lists made empty.
conformed AS (
    SELECT * REPLACE (
        coalesce(collectionMemberIds, []) AS collectionMemberIds, coalesce(categories, []) AS categories,
        coalesce(brands, []) AS brands, coalesce(tags, []) AS tags, coalesce(images, []) AS images,
        coalesce(sizes, []) AS sizes, coalesce(materials, []) AS materials, coalesce(patterns, []) AS patterns,
        coalesce(conditions, []) AS conditions, coalesce(promotions, []) AS promotions,
        [CASE WHEN a IS NOT NULL THEN {'key': a.key, 'value': CASE WHEN a.value IS NOT NULL THEN
             {'text': coalesce(a.value.text, []), 'numbers': coalesce(a.value.numbers, []),
              'searchable': a.value.searchable, 'indexable': a.value.indexable} END} END
         FOR a IN coalesce(attributes, [])] AS attributes,
        [CASE WHEN f IS NOT NULL THEN {'type': f.type, 'placeIds': coalesce(f.placeIds, [])} END
         FOR f IN coalesce(fulfillmentInfo, [])] AS fulfillmentInfo,
        CASE WHEN rating IS NOT NULL THEN {'ratingCount': rating.ratingCount, 'averageRating': rating.averageRating,
             'ratingHistogram': coalesce(rating.ratingHistogram, [])} END AS rating,
        CASE WHEN audience IS NOT NULL THEN {'genders': coalesce(audience.genders, []),
             'ageGroups': coalesce(audience.ageGroups, [])} END AS audience,
        CASE WHEN colorInfo IS NOT NULL THEN {'colorFamilies': coalesce(colorInfo.colorFamilies, []),
             'colors': coalesce(colorInfo.colors, [])} END AS colorInfo)
    FROM nested_rows
),
conformed_stored AS (SELECT * FROM conformed WHERE source = 'stored' AND row_no IN (SELECT row_no FROM stored)),

-- The stored catalog after a refresh from today's feed, and after one from the delivered files.
refreshed AS (
    SELECT source, product_key, product_key::VARCHAR AS id, summary AS title, breadcrumbs AS categories,
           sale_price AS price, availability, quantity AS availableQuantity,
           CASE WHEN product_key IN (SELECT product_key FROM stored) THEN 'replaced' ELSE 'inserted' END AS action
    FROM first_good_rows WHERE source <> 'history'
    UNION ALL
    SELECT run, s.product_key, id, title, coalesce(categories, []), priceInfo.price,
           CASE WHEN loads IS NULL THEN 'OUT_OF_STOCK' ELSE availability END,
           CASE WHEN loads IS NULL THEN 0 ELSE availableQuantity END,
           CASE WHEN loads IS NULL THEN 'delisted' ELSE 'held' END
    FROM stored s
    JOIN (VALUES ('today'), ('files')) AS runs(run) ON true
    LEFT JOIN (SELECT source, product_key, bool_or(good) AS loads FROM checked GROUP BY ALL) m
           ON m.source = run AND m.product_key = s.product_key
    WHERE loads IS NOT TRUE
),
-- The catalog as of each feed date, when the archived feeds are loaded in turn with bad rows set aside.
replayed AS (
    SELECT as_of, product_key::VARCHAR AS id, summary AS title, breadcrumbs AS categories, sale_price AS price,
           CASE WHEN missed THEN 'OUT_OF_STOCK' ELSE availability END AS availability,
           CASE WHEN missed THEN 0 ELSE quantity END AS availableQuantity, first_feed, feed_date AS last_feed
    FROM (
        SELECT *,
               (SELECT count(*) FROM feeds f WHERE f.feed_date > g.feed_date AND f.feed_date <= as_of) >
               (SELECT count(DISTINCT a.feed_date) FROM archive a
                WHERE a.product_key = g.product_key AND a.feed_date > g.feed_date AND a.feed_date <= as_of) AS missed
        FROM (
            SELECT f.feed_date AS as_of, r.*, min(r.feed_date) OVER (PARTITION BY product_key) AS first_feed
            FROM first_good_rows r JOIN feeds f ON r.feed_date <= f.feed_date
            QUALIFY row_number() OVER (PARTITION BY f.feed_date, product_key ORDER BY r.feed_date DESC) = 1
        ) g
    )
)
