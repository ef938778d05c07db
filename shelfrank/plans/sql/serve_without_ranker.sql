-- uses: valid_requests, fallback_responses
SELECT request_id,
       (row_number() OVER (PARTITION BY request_id ORDER BY retrieval_score DESC, item_id))::INT
           AS rank,
       user_id, item_id, round_even(retrieval_score * 10000, 0) / 10000 AS score,
       false AS fallback_used
FROM valid_requests JOIN candidate_pool USING (user_id)
QUALIFY rank <= wanted
UNION ALL
SELECT *, true FROM fallback_responses
