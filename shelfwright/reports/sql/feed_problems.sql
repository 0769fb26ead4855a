SELECT line_no, reason, productCode, reason <> 'bad_sizes' AS fatal
FROM (SELECT line_no, unnest(reasons) AS reason, productCode FROM feed)
