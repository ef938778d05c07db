-- uses: ranked_candidates
SELECT user_id, rank, item_id, score,
       (row_number() OVER (PARTITION BY user_id ORDER BY retrieval_score DESC, item_id))::INT
           AS retrieval_rank
FROM ranked_candidates
QUALIFY rank <= 10
