-- The ranker's table with each row's score and its rank among the user's candidates.
-- uses: build_ranking_dataset, score_candidates
SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY pred_score DESC, item_id))::INT AS rank,
       round_even(pred_score * 10000, 0) / 10000 AS score
FROM build_ranking_dataset JOIN score_candidates USING (user_id, item_id)
