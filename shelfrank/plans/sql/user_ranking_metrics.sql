-- uses: retrieval_order, relevant_counts, head_items
SELECT user_id, relevant_items, sum(label / log2(rank + 1)) / ideal AS ndcg_at_10,
       sum(label) / relevant_items AS recall_at_10,
       sum(label * hits_so_far / rank) / least(relevant_items, 10) AS map_at_10,
       max(label / rank) AS mrr_at_10, count(*) FILTER (is_head) / 10 AS head_item_ratio_at_10
FROM (
    SELECT *, sum(label) OVER (PARTITION BY user_id ORDER BY rank) AS hits_so_far
    FROM retrieval_order
    WHERE rank <= 10
)
JOIN relevant_counts USING (user_id)
LEFT JOIN head_items USING (item_id)
GROUP BY user_id, relevant_items, ideal
