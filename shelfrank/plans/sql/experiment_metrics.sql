-- uses: experiment_actions
SELECT arm, count(DISTINCT impression_id) AS impression_count,
       count(DISTINCT session_id) AS session_count,
       count(*) FILTER (action_type = 'click') AS click_count,
       count(DISTINCT session_id) FILTER (action_type = 'addtocart') AS cart_sessions,
       count(DISTINCT session_id) FILTER (action_type = 'transaction') AS transaction_sessions,
       count(DISTINCT user_id) FILTER (action_type = 'transaction') AS converted_users,
       click_count / impression_count AS click_rate, cart_sessions / impression_count AS cart_rate,
       transaction_sessions / nullif(session_count, 0) AS conversion_rate,
       coalesce(sum(revenue) FILTER (action_type = 'transaction' AND user_id IS NOT NULL), 0)
           / nullif(converted_users, 0) AS order_value
FROM experiment_actions
GROUP BY arm
