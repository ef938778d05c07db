-- uses: distinct_events
SELECT seq, user_id, item_id, datetime, event, event_weight FROM distinct_events
