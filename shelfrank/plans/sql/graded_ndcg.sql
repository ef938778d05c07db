WITH ranked AS (
    SELECT user_id,
           row_number() OVER (PARTITION BY user_id ORDER BY als_score DESC NULLS LAST, candidate_id)
               AS rank,
           row_number() OVER (PARTITION BY user_id ORDER BY relevance DESC) AS best_rank,
           (pow(2, relevance) - 1) / log2(rank + 1) AS actual,
           (pow(2, relevance) - 1) / log2(best_rank + 1) AS best
    FROM graded_candidates
)
SELECT user_id,
       sum(actual) FILTER (rank <= 5) / sum(best) FILTER (best_rank <= 5) AS ndcg_at_5,
       sum(actual) FILTER (rank <= 10) / sum(best) FILTER (best_rank <= 10) AS ndcg_at_10,
       sum(actual) FILTER (rank <= 20) / sum(best) FILTER (best_rank <= 20) AS ndcg_at_20
FROM ranked
GROUP BY user_id
HAVING sum(best) > 0
