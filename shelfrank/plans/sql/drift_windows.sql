-- The candidates of test users, divided at the median of their users' first test times.
-- uses: test_events
SELECT user_id, item_id, arrived_ms <= median(arrived_ms) OVER () AS is_baseline
FROM candidate_pool
JOIN (SELECT user_id, min(timestamp_ms) AS arrived_ms FROM test_events GROUP BY ALL) USING (user_id)
