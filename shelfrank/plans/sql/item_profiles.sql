-- uses: build_ranking_dataset
SELECT item_id, avg(item_total_events) AS item_total_events, avg(item_views) AS item_views,
       avg(item_cart_adds) AS item_cart_adds, avg(item_transactions) AS item_transactions,
       avg(item_unique_users) AS item_unique_users,
       avg(item_conversion_rate) AS item_conversion_rate,
       avg(item_days_since_last_event) AS item_days_since_last_event,
       any_value(category_id) AS category_id
FROM build_ranking_dataset
GROUP BY item_id
