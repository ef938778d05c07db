-- uses: train_events, encode_ids
SELECT user_id, item_id, users.first_seen_index AS user_index, items.first_seen_index AS item_index,
       coalesce(sum(event_weight), 0) AS weight
FROM train_events
JOIN encode_ids AS users ON users.kind = 'user' AND users.entity_id = user_id
JOIN encode_ids AS items ON items.kind = 'item' AND items.entity_id = item_id
GROUP BY ALL
