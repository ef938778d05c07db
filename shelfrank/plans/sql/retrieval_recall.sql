-- uses: retrieval_order, relevant_counts
WITH depths AS (
    SELECT unnest([5, 10, 20, 100]) AS k
), per_user AS (
    SELECT k, count(*) FILTER (label = 1 AND rank <= k) / relevant_items AS recall
    FROM retrieval_order JOIN relevant_counts USING (user_id), depths
    GROUP BY k, user_id, relevant_items
)
SELECT k, count(recall) AS user_count, count(*) FILTER (recall > 0) AS users_with_hit,
       avg(recall) AS mean_recall
FROM depths LEFT JOIN per_user USING (k)
GROUP BY k
