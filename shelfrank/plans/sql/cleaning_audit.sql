-- uses: distinct_events, active_events, train_events, test_events
WITH staged AS (
    SELECT 'raw' AS stage, seq, visitorid AS user_id, itemid AS item_id FROM shop_events
    UNION ALL
    SELECT 'complete', seq, visitorid, itemid FROM shop_events
    WHERE timestamp_ms IS NOT NULL AND visitorid IS NOT NULL AND itemid IS NOT NULL
    UNION ALL SELECT 'deduplicated', seq, user_id, item_id FROM distinct_events
    UNION ALL SELECT 'active', seq, user_id, item_id FROM active_events
    UNION ALL SELECT 'train', seq, user_id, item_id FROM train_events
    UNION ALL
    SELECT 'test_all', seq, user_id, item_id FROM active_events WHERE timestamp_ms >= cutoff_ms
    UNION ALL SELECT 'test', seq, user_id, item_id FROM test_events
)
SELECT stage, count(seq) AS event_count, count(DISTINCT user_id) AS user_count,
       count(DISTINCT item_id) AS item_count,
       1 - event_count / nullif(user_count * item_count, 0) AS sparsity,
       CASE WHEN stage IN ('train', 'test_all', 'test')
            THEN event_count / (SELECT nullif(count(*), 0) FROM active_events)
       END AS share_of_active,
       (SELECT max(cutoff_ms) FROM active_events) AS cutoff_ms
FROM unnest(['raw', 'complete', 'deduplicated', 'active', 'train', 'test_all', 'test']) AS t(stage)
LEFT JOIN staged USING (stage)
GROUP BY stage
