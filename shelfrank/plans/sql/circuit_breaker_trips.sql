WITH breaches AS (
    SELECT date_trunc('minute', make_timestamp(epoch_us(shown_at))) AS start, count(*) AS requests,
           count(*) FILTER (http_status BETWEEN 500 AND 599) AS errors
    FROM (SELECT DISTINCT * FROM impressions)
    GROUP BY start
    HAVING errors * 200 > requests
)
SELECT min(start) AS period_start, min(start) + INTERVAL 2 MINUTE AS tripped_at,
       max(start) + INTERVAL 1 MINUTE AS period_end, sum(requests)::BIGINT AS request_count,
       sum(errors)::BIGINT AS error_count
FROM (SELECT *, start - to_minutes(row_number() OVER (ORDER BY start)) AS run FROM breaches)
GROUP BY run
HAVING count(*) >= 2
