-- uses: test_events
SELECT user_id, item_id, max(event_weight) AS max_weight,
       count(*) OVER (PARTITION BY user_id) AS relevant_items
FROM test_events
GROUP BY user_id, item_id
