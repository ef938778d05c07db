SELECT DISTINCT action_id, impression_id, user_id, arm, item_id, action_type,
       list_position([entry.item_id FOR entry IN recommendations], item_id) AS list_position
FROM impression_actions JOIN impressions USING (impression_id)
WHERE item_id IS NOT NULL AND list_position > 0
  AND epoch_us(acted_at) - epoch_us(shown_at) BETWEEN 0 AND 900000000
