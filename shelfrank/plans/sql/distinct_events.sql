-- The first delivery of every complete event, with its weight.
SELECT seq, visitorid AS user_id, itemid AS item_id, timestamp_ms,
       epoch_ms(timestamp_ms) AS datetime, event, transactionid,
       (CASE event WHEN 'view' THEN 1 WHEN 'addtocart' THEN 2 WHEN 'transaction' THEN 3 END)::DOUBLE
           AS event_weight
FROM shop_events
WHERE timestamp_ms IS NOT NULL AND visitorid IS NOT NULL AND itemid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY visitorid, itemid, timestamp_ms ORDER BY seq) = 1
