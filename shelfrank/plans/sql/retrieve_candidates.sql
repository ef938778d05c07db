-- uses: pair_scores
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY retrieval_score DESC, item_id))::INT
           AS rank,
       item_id, retrieval_score
FROM pair_scores
QUALIFY rank <= 100
