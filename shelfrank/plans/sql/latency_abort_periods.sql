WITH breaches AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, make_timestamp(epoch_us(shown_at))) AS start,
           count(*) AS requests, quantile_cont(latency_ms, 0.95) AS p95_ms
    FROM (SELECT DISTINCT * FROM impressions WHERE arm = 'treatment' AND latency_ms IS NOT NULL)
    GROUP BY start
    HAVING p95_ms > 35
)
SELECT min(start) AS period_start, max(start) + INTERVAL 5 MINUTE AS period_end,
       count(*) AS window_count, sum(requests)::BIGINT AS request_count, max(p95_ms) AS worst_p95_ms
FROM (SELECT *, start - to_minutes(5 * row_number() OVER (ORDER BY start)) AS run FROM breaches)
GROUP BY run
HAVING count(*) >= 4
