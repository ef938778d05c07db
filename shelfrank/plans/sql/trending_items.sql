WITH windowed AS (
    SELECT epoch_ms(timestamp_ms)::DATE + unnest(range(7))::INT AS last_date, itemid AS item_id,
           CASE event WHEN 'view' THEN 1 WHEN 'addtocart' THEN 2 WHEN 'transaction' THEN 3 ELSE 0
           END AS weight
    FROM shop_events
    WHERE timestamp_ms IS NOT NULL AND itemid IS NOT NULL
)
SELECT last_date,
       (row_number() OVER (PARTITION BY last_date ORDER BY sum(weight) DESC, item_id))::INT AS rank,
       item_id, sum(weight)::DOUBLE AS total_weight
FROM windowed
GROUP BY last_date, item_id
QUALIFY rank <= 10
