-- uses: ranked_candidates
SELECT user_id, item_id, rank AS actual_rank, retrieval_score, item_total_events,
       user_days_since_last_event, pred_score
FROM ranked_candidates
WHERE label = 1
QUALIFY min(rank) OVER (PARTITION BY user_id) > 10
