-- uses: distinct_events
WITH elements AS (
    SELECT impression_id, user_id, shown_at, epoch_us(shown_at) AS shown_us,
           generate_subscripts(recommendations, 1)::INT AS list_position,
           unnest(recommendations).item_id AS item_id
    FROM (SELECT DISTINCT * FROM impressions WHERE http_status = 200 AND user_id IS NOT NULL)
), shown AS (
    SELECT * FROM elements WHERE item_id IS NOT NULL
), users AS (
    SELECT s.user_id, shown_us, count(event) AS user_total_events,
           count(*) FILTER (event = 'view') AS user_views,
           count(*) FILTER (event = 'addtocart') AS user_cart_adds,
           count(*) FILTER (event = 'transaction') AS user_transactions,
           coalesce((shown_us - 1000 * max(timestamp_ms)::HUGEINT) / 86400e6, 0)
               AS user_days_since_last_event
    FROM (SELECT DISTINCT user_id, shown_us FROM shown) s
    LEFT JOIN distinct_events e ON e.user_id = s.user_id AND 1000 * timestamp_ms::HUGEINT < shown_us
    GROUP BY s.user_id, shown_us
), items AS (
    SELECT s.item_id, shown_us, count(event) AS item_total_events,
           count(*) FILTER (event = 'view') AS item_views,
           count(*) FILTER (event = 'addtocart') AS item_cart_adds,
           count(*) FILTER (event = 'transaction') AS item_transactions,
           count(DISTINCT user_id) AS item_unique_users,
           item_transactions / (item_views + 1) AS item_conversion_rate,
           coalesce((shown_us - 1000 * max(timestamp_ms)::HUGEINT) / 86400e6, 0)
               AS item_days_since_last_event
    FROM (SELECT DISTINCT item_id, shown_us FROM shown) s
    LEFT JOIN distinct_events e ON e.item_id = s.item_id AND 1000 * timestamp_ms::HUGEINT < shown_us
    GROUP BY s.item_id, shown_us
), snapshots AS (
    SELECT item_id, shown_us, trim(property_value, ' ') AS text, try_cast(text AS DOUBLE) AS number
    FROM items JOIN item_properties ON itemid = item_id AND 1000 * timestamp_ms::HUGEINT < shown_us
    WHERE property = 'categoryid'
    QUALIFY row_number() OVER (PARTITION BY item_id, shown_us ORDER BY timestamp_ms DESC, seq) = 1
), grades AS (
    SELECT impression_id, item_id,
           max(list_position(['click', 'addtocart', 'transaction'], action_type)) AS grade
    FROM impression_actions
    GROUP BY impression_id, item_id
)
SELECT impression_id, list_position, user_id, item_id, shown_at, coalesce(grade, 0) AS relevance,
       users.* EXCLUDE (user_id, shown_us), items.* EXCLUDE (item_id, shown_us),
       CASE WHEN regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND abs(number) < 1e15
            THEN trunc(number)::BIGINT ELSE -1 END AS category_id
FROM shown
JOIN users USING (user_id, shown_us)
JOIN items USING (item_id, shown_us)
LEFT JOIN snapshots USING (item_id, shown_us)
LEFT JOIN grades USING (impression_id, item_id)
