WITH anchored AS (
    SELECT request_id, user_id, timestamp_ms AS latest_ms
    FROM (SELECT DISTINCT request_id, user_id, epoch_us(requested_at) AS asked_us
          FROM recommend_requests WHERE user_id IS NOT NULL)
    ASOF LEFT JOIN (SELECT visitorid, timestamp_ms, timestamp_ms * 1000 AS event_us
                    FROM shop_events WHERE timestamp_ms IS NOT NULL)
        ON user_id = visitorid AND asked_us >= event_us
)
SELECT request_id, user_id, count(seq)::DOUBLE AS session_event_count,
       (count(*) FILTER (event = 'addtocart'))::DOUBLE AS session_cart_count,
       session_cart_count / (count(*) FILTER (event = 'view') + 1e-5) AS session_view_cart_ratio,
       coalesce(max(timestamp_ms) - min(timestamp_ms), 0) / 1000 AS session_dwell_seconds
FROM anchored
LEFT JOIN shop_events
    ON user_id = visitorid AND timestamp_ms BETWEEN latest_ms - 900000 AND latest_ms
GROUP BY request_id, user_id
