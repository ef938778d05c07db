-- uses: valid_requests, ranked_candidates, fallback_responses
SELECT request_id, rank, user_id, item_id, score,
       if(category = -1, ((item_id % 7 + 7) % 7 + 1) * 150 + 100, category) AS category_id,
       category = -1 AS category_is_placeholder, fallback_used, fallback_used AS is_cold_start
FROM (
    SELECT request_id, rank, user_id, item_id, score, category_id AS category,
           false AS fallback_used
    FROM valid_requests JOIN ranked_candidates USING (user_id)
    WHERE rank <= wanted
    UNION ALL
    SELECT *, -1, true FROM fallback_responses
)
