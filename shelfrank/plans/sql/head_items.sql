-- uses: train_events
SELECT item_id, count(*) AS train_events,
       row_number() OVER (ORDER BY count(*) DESC, item_id) AS item_rank,
       item_rank <= count(*) OVER () // 5 AS is_head
FROM train_events
GROUP BY item_id
