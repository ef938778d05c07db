-- uses: ground_truth
SELECT user_id, item_id, retrieval_score, (relevant_items IS NOT NULL)::INT AS label,
       coalesce(max_weight, 0)::INT AS relevance
FROM candidate_pool LEFT JOIN ground_truth USING (user_id, item_id)
