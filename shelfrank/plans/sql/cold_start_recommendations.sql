-- uses: user_activity, train_events, popular_items
SELECT user_id, rank, item_id, round(1 / rank, 4) AS score,
       ((item_id % 7 + 7) % 7 + 1) * 150 + 100 AS category_id
FROM user_activity, popular_items
WHERE rank <= 10 AND user_id NOT IN (SELECT user_id FROM train_events)
