-- uses: active_events
SELECT * EXCLUDE (cutoff_ms) FROM active_events WHERE timestamp_ms < cutoff_ms
