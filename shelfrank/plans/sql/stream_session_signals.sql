SELECT visitorid AS user_id, count(*)::DOUBLE AS session_event_count,
       (count(*) FILTER (event = 'addtocart'))::DOUBLE AS session_cart_count,
       session_cart_count / (count(*) FILTER (event = 'view') + 1e-5) AS session_view_cart_ratio,
       (max(timestamp_ms) - min(timestamp_ms)) / 1000 AS session_dwell_seconds
FROM (
    SELECT * FROM shop_events WHERE visitorid IS NOT NULL
    QUALIFY timestamp_ms >= max(timestamp_ms) OVER (PARTITION BY visitorid) - 900000
)
GROUP BY visitorid
