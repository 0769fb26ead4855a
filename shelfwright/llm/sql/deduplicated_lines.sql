WITH documents_split AS (
    SELECT row_number() OVER () AS row_no, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT row_no, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM documents_split
), keyed AS MATERIALIZED (
    SELECT *, translate(trim(line, concat(' ', chr(9), chr(10), chr(11), chr(12), chr(13))),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
), repeated AS (
    SELECT line_key, max(doc_id) AS keeper FROM keyed
    WHERE length(line_key) >= 40 GROUP BY line_key HAVING count(DISTINCT doc_id) >= 5
), judged AS (
    SELECT *, keeper IS NOT NULL AND doc_id IS DISTINCT FROM keeper AS dropped
    FROM keyed LEFT JOIN repeated USING (line_key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY row_no, doc_id
