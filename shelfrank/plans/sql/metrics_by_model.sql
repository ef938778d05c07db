-- The quality of each evaluated user's top ten under each of the three orders.
-- uses: ranked_candidates, retrieval_order, popular_items, ground_truth, relevant_counts
-- uses: head_items
WITH lists AS (
    SELECT 'ranker' AS model, user_id, item_id, rank FROM ranked_candidates
    UNION ALL
    SELECT 'retrieval', user_id, item_id, rank FROM retrieval_order
    UNION ALL
    SELECT 'popularity', user_id, item_id, rank
    FROM (SELECT DISTINCT user_id FROM candidate_pool), popular_items
), judged AS (
    SELECT lists.*, (relevant_items IS NOT NULL)::INT AS hit,
           sum(hit) OVER (PARTITION BY model, user_id ORDER BY rank) AS hits_so_far
    FROM lists LEFT JOIN ground_truth USING (user_id, item_id)
    WHERE rank <= 10
)
SELECT model, user_id, sum(hit / log2(rank + 1)) / ideal AS ndcg,
       sum(hit) / relevant_items AS recall,
       sum(hit * hits_so_far / rank) / least(relevant_items, 10) AS average_precision,
       max(hit / rank) AS reciprocal_rank, count(*) FILTER (is_head) / 10 AS head_ratio
FROM judged JOIN relevant_counts USING (user_id) LEFT JOIN head_items USING (item_id)
GROUP BY model, user_id, relevant_items, ideal
