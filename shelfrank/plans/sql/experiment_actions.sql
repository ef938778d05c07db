-- The successful impressions of the experiment, each with its actions if it has any.
SELECT impression_id, arm, user_id, session_id, action_type, revenue
FROM (SELECT DISTINCT * FROM impressions WHERE arm IS NOT NULL AND http_status = 200)
LEFT JOIN (SELECT DISTINCT * FROM impression_actions) USING (impression_id)
