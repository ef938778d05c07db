SELECT arm, make_timestamp(epoch_us(shown_at))::DATE AS shown_date, count(*) AS request_count,
       quantile_cont(latency_ms, 0.95) AS p95_ms, quantile_cont(latency_ms, 0.99) AS p99_ms,
       count(*) FILTER (http_status BETWEEN 500 AND 599) / count(*) AS error_rate,
       count(*) FILTER (fallback_used) / count(*) AS fallback_rate,
       coalesce(p95_ms <= 20 AND p99_ms <= 50, true) AS latency_ok,
       error_rate < 0.001 AS errors_ok, fallback_rate < 0.001 AS fallback_ok
FROM (SELECT DISTINCT * FROM impressions WHERE arm IS NOT NULL)
GROUP BY arm, shown_date
