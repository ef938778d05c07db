-- uses: user_activity
WITH size AS (
    SELECT count(*) AS event_count, count(DISTINCT visitorid) AS user_count,
           count(DISTINCT itemid) AS item_count,
           1 - event_count / nullif(user_count * item_count, 0) AS sparsity
    FROM shop_events
), activity AS (
    SELECT avg(event_count) AS activity_mean, stddev_samp(event_count) AS activity_stddev,
           min(event_count) AS activity_min, max(event_count) AS activity_max,
           quantile_cont(event_count, 0.5) AS activity_p50,
           quantile_cont(event_count, 0.75) AS activity_p75,
           quantile_cont(event_count, 0.9) AS activity_p90,
           quantile_cont(event_count, 0.99) AS activity_p99,
           quantile_cont(event_count, 0.999) AS activity_p999
    FROM user_activity
), span AS (
    SELECT epoch_ms(min(timestamp_ms)) AS first_event, epoch_ms(max(timestamp_ms)) AS last_event
    FROM shop_events
)
SELECT * FROM size POSITIONAL JOIN activity POSITIONAL JOIN span
