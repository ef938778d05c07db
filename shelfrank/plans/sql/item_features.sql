-- uses: train_events, item_categories
SELECT item_id, count(event) AS item_total_events,
       count(*) FILTER (event = 'view') AS item_views,
       count(*) FILTER (event = 'addtocart') AS item_cart_adds,
       count(*) FILTER (event = 'transaction') AS item_transactions,
       count(DISTINCT user_id) AS item_unique_users,
       item_transactions / (item_views + 1) AS item_conversion_rate,
       (max(max(timestamp_ms)) OVER () - max(timestamp_ms)) / 86400000
           AS item_days_since_last_event,
       coalesce(any_value(category_id), -1) AS category_id
FROM train_events LEFT JOIN item_categories USING (item_id)
GROUP BY item_id
