-- uses: user_activity
SELECT *, quantile_cont(event_count, 0.999) OVER () AS threshold
FROM user_activity
QUALIFY event_count > threshold
