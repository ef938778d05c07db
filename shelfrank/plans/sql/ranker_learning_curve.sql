-- uses: reached_leaves, graded_labels
WITH staged AS (
    SELECT user_id, item_id, tree_id, label,
           sum(leaf_value) OVER (PARTITION BY user_id, item_id ORDER BY tree_id) AS score
    FROM reached_leaves JOIN graded_labels USING (user_id, item_id)
), ranked AS (
    SELECT user_id, tree_id,
           row_number() OVER (PARTITION BY user_id, tree_id ORDER BY score DESC, item_id) AS rank,
           label / log2(rank + 1) AS actual,
           (rank <= sum(label) OVER (PARTITION BY user_id, tree_id))::INT / log2(rank + 1) AS best
    FROM staged
), per_user AS (
    SELECT tree_id,
           sum(actual) FILTER (rank <= 5) / sum(best) FILTER (rank <= 5) AS at_5,
           sum(actual) FILTER (rank <= 10) / sum(best) FILTER (rank <= 10) AS at_10,
           sum(actual) FILTER (rank <= 20) / sum(best) FILTER (rank <= 20) AS at_20
    FROM ranked
    GROUP BY user_id, tree_id
    HAVING sum(best) > 0
)
SELECT (row_number() OVER (ORDER BY tree_id))::INT AS tree_count, count(at_5) AS user_count,
       avg(at_5) AS ndcg_at_5, avg(at_10) AS ndcg_at_10, avg(at_20) AS ndcg_at_20
FROM (SELECT DISTINCT tree_id FROM ranker_nodes) LEFT JOIN per_user USING (tree_id)
GROUP BY tree_id
