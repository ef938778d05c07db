SELECT itemid AS item_id, count(*) FILTER (event = 'view') AS item_views,
       count(*) FILTER (event = 'addtocart') AS item_cart_adds,
       count(*) FILTER (event = 'transaction') AS item_transactions,
       (item_views + 2 * item_cart_adds + 3 * item_transactions)::DOUBLE AS total_weight,
       item_transactions / (item_views + 1) AS item_conversion_rate,
       epoch_ms(max(timestamp_ms)) AS last_event
FROM shop_events
WHERE itemid IS NOT NULL
GROUP BY itemid
