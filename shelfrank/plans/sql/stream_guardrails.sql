SELECT arm, time_bucket(INTERVAL 5 MINUTE, make_timestamp(epoch_us(shown_at))) AS window_start,
       count(*) AS request_count, count(*) FILTER (http_status BETWEEN 500 AND 599) AS error_count,
       count(*) FILTER (fallback_used) AS fallback_count, quantile_cont(latency_ms, 0.95) AS p95_ms,
       coalesce(p95_ms > 35, false) AS latency_breach,
       error_count * 200 > request_count AS error_breach
FROM (SELECT DISTINCT * FROM impressions WHERE arm IS NOT NULL)
GROUP BY arm, window_start
