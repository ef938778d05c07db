SELECT DISTINCT request_id, user_id, coalesce(top_k, 10) AS wanted
FROM recommend_requests
WHERE user_id IS NOT NULL AND wanted BETWEEN 1 AND 100
