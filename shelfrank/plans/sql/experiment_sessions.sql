-- Each arm's sessions, those with a cart add, and those that ended after one list without action.
-- uses: experiment_actions
SELECT arm, count(*) AS session_count, count(*) FILTER (carts > 0) AS cart_sessions,
       count(*) FILTER (lists = 1 AND actions = 0) AS bounced_sessions
FROM (
    SELECT arm, count(DISTINCT impression_id) AS lists,
           count(*) FILTER (action_type = 'addtocart') AS carts,
           count(*) FILTER (action_type IN ('click', 'addtocart', 'transaction')) AS actions
    FROM experiment_actions
    WHERE session_id IS NOT NULL
    GROUP BY arm, session_id
)
GROUP BY arm
