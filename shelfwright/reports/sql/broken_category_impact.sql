WITH blocked AS (
    SELECT line_no, code,
           CASE WHEN list_contains(chain, stop) THEN 'cycle' ELSE 'missing' END AS kind,
           CASE WHEN list_contains(chain, stop) THEN list_min(chain[list_position(chain, stop):])
                ELSE coalesce(stop, code) END AS cause_code
    FROM (SELECT line_no, unnest(codes) AS code FROM feed) LEFT JOIN tree USING (code)
    WHERE path IS NULL
)
SELECT kind, cause_code, count(DISTINCT line_no) AS blocked_rows, count(DISTINCT code) AS used_codes,
       count(DISTINCT line_no) FILTER (causes = 1) AS sole_cause_rows
FROM (SELECT *, count(DISTINCT kind || cause_code) OVER (PARTITION BY line_no) AS causes FROM blocked)
GROUP BY kind, cause_code
