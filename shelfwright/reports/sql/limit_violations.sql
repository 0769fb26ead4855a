SELECT row_no, rule, id
FROM (
    SELECT row_no, id, unnest([
        CASE WHEN len(tags) > 250 THEN 'tag_count' END,
        CASE WHEN list_max([length(t) FOR t IN tags]) > 1000 THEN 'tag_length' END,
        CASE WHEN len(attributes) > 200 THEN 'attribute_count' END,
        CASE WHEN len([a FOR a IN attributes IF a.value.indexable
                       AND regexp_full_match(a.key, '[a-zA-Z0-9][a-zA-Z0-9_]*') IS NOT TRUE]) > 0
             THEN 'attribute_key' END,
        CASE WHEN list_max([len(a.value.text) FOR a IN attributes]) > 400 THEN 'text_count' END,
        CASE WHEN len([t FOR t IN texts IF t IS NULL OR t = '']) > 0 THEN 'text_empty' END,
        CASE WHEN list_max([length(t) FOR t IN texts]) > 256 THEN 'text_length' END,
        CASE WHEN list_max([len(a.value.numbers) FOR a IN attributes]) > 400 THEN 'number_count' END,
        CASE WHEN len(materials) > 20 THEN 'material_count' END,
        CASE WHEN list_max([length(m) FOR m IN materials]) > 128 THEN 'material_length' END]) AS rule
    FROM (SELECT *, flatten([a.value.text FOR a IN attributes]) AS texts FROM stored_catalog)
)
WHERE rule IS NOT NULL
