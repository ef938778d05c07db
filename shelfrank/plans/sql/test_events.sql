-- uses: active_events, train_events
SELECT * EXCLUDE (cutoff_ms)
FROM active_events
WHERE timestamp_ms >= cutoff_ms AND user_id IN (SELECT user_id FROM train_events)
