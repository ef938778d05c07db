-- uses: ground_truth, relevant_counts, popular_items
SELECT count(*) AS user_count, avg(dcg / ideal) AS ndcg_at_10,
       avg(hits / relevant_items) AS recall_at_10
FROM (
    SELECT user_id, count(rank) AS hits, coalesce(sum(1 / log2(rank + 1)), 0) AS dcg
    FROM ground_truth LEFT JOIN (SELECT * FROM popular_items WHERE rank <= 10) USING (item_id)
    GROUP BY user_id
)
JOIN relevant_counts USING (user_id)
