SELECT seq, visitorid AS user_id, itemid AS item_id,
       (CASE event WHEN 'addtocart' THEN 3 WHEN 'transaction' THEN 5 ELSE 1 END)::DOUBLE AS weight
FROM shop_events
QUALIFY count(visitorid) OVER (PARTITION BY visitorid) >= 3
    AND count(itemid) OVER (PARTITION BY itemid) >= 5
