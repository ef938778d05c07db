WITH RECURSIVE passes AS (
    SELECT visitorid AS user_id, itemid AS item_id, count(*) AS event_count, false AS is_stable
    FROM shop_events
    WHERE visitorid IS NOT NULL AND itemid IS NOT NULL
    GROUP BY ALL
    UNION ALL
    SELECT user_id, item_id, event_count, bool_and(supported) OVER () AS is_stable
    FROM (
        SELECT user_id, item_id, event_count,
               sum(event_count) OVER (PARTITION BY user_id) >= 3
               AND sum(event_count) OVER (PARTITION BY item_id) >= 5 AS supported
        FROM passes
        WHERE NOT is_stable
    )
    QUALIFY supported
)
SELECT user_id, item_id, event_count FROM passes WHERE is_stable
