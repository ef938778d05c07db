-- uses: train_events
SELECT user_id, count(event) AS user_total_events,
       count(*) FILTER (event = 'view') AS user_views,
       count(*) FILTER (event = 'addtocart') AS user_cart_adds,
       count(*) FILTER (event = 'transaction') AS user_transactions,
       (max(max(timestamp_ms)) OVER () - max(timestamp_ms)) / 86400000 AS user_days_since_last_event
FROM train_events
GROUP BY user_id
