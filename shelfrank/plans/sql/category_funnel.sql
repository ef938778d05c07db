-- uses: train_events, item_categories
SELECT coalesce(category_id, -1) AS category_id, count(DISTINCT item_id) AS item_count,
       count(DISTINCT user_id) AS user_count,
       count(*) FILTER (event = 'view') AS view_count,
       count(*) FILTER (event = 'addtocart') AS cart_count,
       count(*) FILTER (event = 'transaction') AS transaction_count,
       cart_count / (view_count + 1) AS cart_rate,
       transaction_count / (view_count + 1) AS conversion_rate
FROM train_events LEFT JOIN item_categories USING (item_id)
GROUP BY 1
