SELECT feed_date, reason, count(*) AS problem_rows, min(line_no) AS first_line_no
FROM (SELECT feed_date, line_no, unnest(reasons) AS reason FROM archive)
GROUP BY feed_date, reason
