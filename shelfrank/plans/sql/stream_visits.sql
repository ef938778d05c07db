SELECT visitorid AS user_id, epoch_ms(min(timestamp_ms)) AS visit_start,
       epoch_ms(max(timestamp_ms)) AS visit_end, count(*) AS event_count,
       count(*) FILTER (event = 'view') AS view_count,
       count(*) FILTER (event = 'addtocart') AS cart_count,
       count(*) FILTER (event = 'transaction') AS transaction_count,
       max(max(timestamp_ms)) OVER () - max(timestamp_ms) > 900000 AS is_closed
FROM (
    SELECT *, count(*) FILTER (pause > 900000) OVER in_order AS visit
    FROM (
        SELECT *,
               timestamp_ms - lag(timestamp_ms) OVER (PARTITION BY visitorid ORDER BY timestamp_ms)
                   AS pause
        FROM shop_events WHERE visitorid IS NOT NULL AND timestamp_ms IS NOT NULL
    )
    WINDOW in_order AS (PARTITION BY visitorid ORDER BY timestamp_ms)
)
GROUP BY visitorid, visit
