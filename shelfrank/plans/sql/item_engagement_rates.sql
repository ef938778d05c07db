-- uses: earlier_raw_events
SELECT itemid AS item_id, count(*) FILTER (event = 'view') AS item_total_views,
       count(*) FILTER (event = 'addtocart') AS item_total_carts,
       count(*) FILTER (event = 'transaction') AS item_total_buys,
       count(DISTINCT visitorid) AS item_unique_users,
       round_even(item_total_carts / (item_total_views + 1) * 10000, 0) / 10000 AS item_cart_rate,
       round_even(item_total_buys / (item_total_views + 1) * 10000, 0) / 10000
           AS item_conversion_rate
FROM earlier_raw_events
WHERE itemid IS NOT NULL
GROUP BY itemid
