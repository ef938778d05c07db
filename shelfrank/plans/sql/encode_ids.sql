-- uses: train_events
SELECT kind, entity_id,
       row_number() OVER (PARTITION BY kind ORDER BY min([timestamp_ms, seq])) - 1
           AS first_seen_index,
       row_number() OVER (PARTITION BY kind ORDER BY entity_id) - 1 AS sorted_index
FROM (
    SELECT unnest(['user', 'item']) AS kind, unnest([user_id, item_id]) AS entity_id, *
    FROM train_events
)
GROUP BY kind, entity_id
