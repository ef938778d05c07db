-- uses: build_ranking_dataset, train_events
WITH signals AS (
    SELECT user_id, count(*)::DOUBLE AS session_event_count,
           (count(*) FILTER (event = 'addtocart'))::DOUBLE AS session_cart_count,
           session_cart_count / (count(*) FILTER (event = 'view') + 1e-5)
               AS session_view_cart_ratio,
           (max(timestamp_ms) - min(timestamp_ms)) / 1000 AS session_dwell_seconds
    FROM (
        SELECT * FROM train_events
        QUALIFY timestamp_ms >= max(timestamp_ms) OVER (PARTITION BY user_id) - 900000
    )
    GROUP BY user_id
)
SELECT coalesce(COLUMNS(*), 0) FROM build_ranking_dataset LEFT JOIN signals USING (user_id)
