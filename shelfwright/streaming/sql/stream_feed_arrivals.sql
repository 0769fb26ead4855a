WITH gaps AS (
    SELECT feed_date, line_no, received_at,
           epoch_us(received_at) - lag(epoch_us(received_at)) OVER (PARTITION BY feed_date ORDER BY received_at) AS gap
    FROM archive
),
deliveries AS (
    SELECT feed_date, min(received_at) AS first_received, max(received_at) AS last_received,
           count(*) AS delivered_rows, min(line_no) AS first_line_no, max(line_no) AS last_line_no
    FROM (SELECT *, count(*) FILTER (gap > 30 * 60e6) OVER (PARTITION BY feed_date ORDER BY received_at) AS delivery
          FROM gaps)
    GROUP BY feed_date, delivery
)
SELECT *,
       EXISTS (SELECT 1 FROM archive a WHERE a.feed_date > d.feed_date AND a.received_at < first_received) AS overtaken
FROM deliveries d
