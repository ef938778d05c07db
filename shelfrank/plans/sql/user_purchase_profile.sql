-- uses: earlier_raw_events
SELECT visitorid AS user_id, count(event) AS user_total_events,
       count(DISTINCT itemid) AS user_unique_items,
       count(*) FILTER (event = 'addtocart') AS user_cart_events,
       count(*) FILTER (event = 'transaction') AS user_buy_events,
       if(user_total_events = 0, 0, user_buy_events / user_total_events) AS user_buy_ratio
FROM earlier_raw_events
WHERE visitorid IS NOT NULL
GROUP BY visitorid
