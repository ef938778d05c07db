-- uses: reached_leaves
SELECT user_id, item_id, coalesce(sum(leaf_value), retrieval_score) AS pred_score
FROM candidate_pool LEFT JOIN reached_leaves USING (user_id, item_id)
GROUP BY user_id, item_id, retrieval_score
